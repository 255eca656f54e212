-- Position, name and Spark type of each landing column, with row and column counts.
SELECT CAST(column_index AS BIGINT) AS posicao, column_name AS coluna, CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS tipo,
        (SELECT count(*) FROM sheet_rows) AS linhas,
        (SELECT count(*) FROM duckdb_columns() WHERE table_name = 'sheet_rows') AS colunas
    FROM duckdb_columns() WHERE table_name = 'sheet_rows'
