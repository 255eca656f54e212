-- Per landed workbook, its newest survey week and the days from that week's end to its landing.
SELECT w.file_id, w.file_name, w.landed_at, COALESCE(s.linhas, 0) AS linhas, s.semana,
    CAST(date_diff('day', s.semana + 6, CAST(w.landed_at AS DATE)) AS BIGINT) AS dias_apos_semana
FROM workbook_files w
LEFT JOIN (SELECT file_id, max(CAST(data_inicial AS DATE)) AS semana, count(*) AS linhas
           FROM sheet_rows GROUP BY file_id) s ON s.file_id = w.file_id
