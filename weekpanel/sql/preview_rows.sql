-- The first five lines in landing order.
SELECT s.* FROM sheet_rows s LEFT JOIN workbook_files w ON w.file_id = s.file_id
    ORDER BY w.landed_at ASC NULLS LAST, s.file_id, s.sheet_row LIMIT 5
