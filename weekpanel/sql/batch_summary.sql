-- Line counts at each load step and the cleaned batch's date range and products.
WITH s AS (SELECT *, data_inicial > CAST((SELECT COALESCE(MAX(ultima_data_carregada), DATE '2012-12-29') FROM load_control) AS TIMESTAMP) AS novo,
        data_inicial > CAST((SELECT COALESCE(MAX(ultima_data_carregada), DATE '2012-12-29') FROM load_control) AS TIMESTAMP) AND produto IN ('GASOLINA COMUM', 'GASOLINA ADITIVADA', 'ETANOL HIDRATADO', 'OLEO DIESEL', 'OLEO DIESEL S10') AS limpo FROM sheet_rows)
    SELECT count(*) AS lidas, count(*) FILTER (WHERE novo) AS novas, count(*) FILTER (WHERE limpo) AS limpas,
        min(data_inicial) FILTER (WHERE limpo) AS inicio, max(data_final) FILTER (WHERE limpo) AS fim,
        max(data_inicial) FILTER (WHERE limpo) AS ultima,
        COALESCE(list_sort(list_distinct(list(produto) FILTER (WHERE limpo))), []) AS produtos
    FROM s
