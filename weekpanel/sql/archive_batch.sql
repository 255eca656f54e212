-- Folder name (newest week) and line count of the cleaned batch; no row when empty.
SELECT strftime(CAST(max(data_inicial) AS DATE), '%Y-%m-%d') AS pasta, count(*) AS linhas
    FROM (SELECT * FROM (SELECT file_id, sheet_row, data_inicial, data_final,
        NULLIF(regiao, '-') AS regiao, NULLIF(estado, '-') AS estado, NULLIF(produto, '-') AS produto,
        numero_de_postos_pesquisados, NULLIF(unidade_de_medida, '-') AS unidade_de_medida,
        preco_medio_revenda, desvio_padrao_revenda, preco_minimo_revenda, preco_maximo_revenda,
        NULLIF(preco_medio_distribuicao, '-') AS preco_medio_distribuicao,
        NULLIF(margem_media_revenda, '-') AS margem_media_revenda
    FROM sheet_rows) d
    WHERE data_inicial > CAST((SELECT COALESCE(MAX(ultima_data_carregada), DATE '2012-12-29') FROM load_control) AS TIMESTAMP) AND produto IN ('GASOLINA COMUM', 'GASOLINA ADITIVADA', 'ETANOL HIDRATADO', 'OLEO DIESEL', 'OLEO DIESEL S10')) b HAVING count(*) > 0
