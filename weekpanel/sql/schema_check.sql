-- The five gated columns with expected and found types.
WITH req(coluna, esperado) AS (VALUES ('unidade_de_medida', 'string'), ('produto', 'string'),
        ('estado', 'string'), ('data_inicial', 'timestamp_ntz'), ('preco_medio_revenda', 'double')),
    found AS (SELECT column_name, CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS tipo FROM duckdb_columns() WHERE table_name = 'sheet_rows')
    SELECT r.coluna, r.esperado, f.tipo AS encontrado, COALESCE(f.tipo = r.esperado, false) AS ok
    FROM req r LEFT JOIN found f ON f.column_name = r.coluna
