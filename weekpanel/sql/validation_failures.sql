-- Every (line, failed rule) of the cleaned landing.
WITH c AS (SELECT * FROM (SELECT file_id, sheet_row, data_inicial, data_final,
        NULLIF(regiao, '-') AS regiao, NULLIF(estado, '-') AS estado, NULLIF(produto, '-') AS produto,
        numero_de_postos_pesquisados, NULLIF(unidade_de_medida, '-') AS unidade_de_medida,
        preco_medio_revenda, desvio_padrao_revenda, preco_minimo_revenda, preco_maximo_revenda,
        NULLIF(preco_medio_distribuicao, '-') AS preco_medio_distribuicao,
        NULLIF(margem_media_revenda, '-') AS margem_media_revenda
    FROM sheet_rows) d WHERE produto IN ('GASOLINA COMUM', 'GASOLINA ADITIVADA', 'ETANOL HIDRATADO', 'OLEO DIESEL', 'OLEO DIESEL S10'))
    SELECT file_id, sheet_row, 'unidade_de_medida' AS coluna, 'not_null' AS regra, CAST(NULL AS VARCHAR) AS valor FROM c WHERE unidade_de_medida IS NULL
    UNION ALL
    SELECT file_id, sheet_row, 'produto' AS coluna, 'not_null' AS regra, CAST(NULL AS VARCHAR) AS valor FROM c WHERE produto IS NULL
    UNION ALL
    SELECT file_id, sheet_row, 'estado' AS coluna, 'not_null' AS regra, CAST(NULL AS VARCHAR) AS valor FROM c WHERE estado IS NULL
    UNION ALL
    SELECT file_id, sheet_row, 'data_inicial' AS coluna, 'not_null' AS regra, CAST(NULL AS VARCHAR) AS valor FROM c WHERE data_inicial IS NULL
    UNION ALL
    SELECT file_id, sheet_row, 'preco_medio_revenda' AS coluna, 'not_null' AS regra, CAST(NULL AS VARCHAR) AS valor FROM c WHERE preco_medio_revenda IS NULL OR isnan(preco_medio_revenda)
    UNION ALL
    SELECT file_id, sheet_row, 'unidade_de_medida' AS coluna, 'in_set' AS regra, CAST(unidade_de_medida AS VARCHAR) AS valor FROM c WHERE unidade_de_medida IS NOT NULL AND unidade_de_medida NOT IN ('R$/l')
    UNION ALL
    SELECT file_id, sheet_row, 'produto' AS coluna, 'in_set' AS regra, CAST(produto AS VARCHAR) AS valor FROM c WHERE produto IS NOT NULL AND produto NOT IN ('GASOLINA COMUM', 'GASOLINA ADITIVADA', 'ETANOL HIDRATADO', 'OLEO DIESEL', 'OLEO DIESEL S10')
    UNION ALL
    SELECT file_id, sheet_row, 'estado' AS coluna, 'in_set' AS regra, CAST(estado AS VARCHAR) AS valor FROM c WHERE estado IS NOT NULL AND estado NOT IN ('ACRE', 'ALAGOAS', 'AMAPA', 'AMAZONAS', 'BAHIA', 'CEARA', 'DISTRITO FEDERAL',
    'ESPIRITO SANTO', 'GOIAS', 'MARANHAO', 'MATO GROSSO', 'MATO GROSSO DO SUL', 'MINAS GERAIS',
    'PARA', 'PARAIBA', 'PARANA', 'PERNAMBUCO', 'PIAUI', 'RIO DE JANEIRO', 'RIO GRANDE DO NORTE',
    'RIO GRANDE DO SUL', 'RONDONIA', 'RORAIMA', 'SANTA CATARINA', 'SAO PAULO', 'SERGIPE', 'TOCANTINS')
    UNION ALL
    SELECT file_id, sheet_row, 'preco_medio_revenda' AS coluna, 'greater_than_0' AS regra, CAST(CAST(preco_medio_revenda AS VARCHAR) AS VARCHAR) AS valor FROM c WHERE preco_medio_revenda IS NOT NULL AND NOT isnan(preco_medio_revenda) AND NOT (preco_medio_revenda > 0)
