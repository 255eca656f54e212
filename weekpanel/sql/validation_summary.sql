-- Failure count per rule, zero counts included.
WITH c AS (SELECT * FROM (SELECT file_id, sheet_row, data_inicial, data_final,
        NULLIF(regiao, '-') AS regiao, NULLIF(estado, '-') AS estado, NULLIF(produto, '-') AS produto,
        numero_de_postos_pesquisados, NULLIF(unidade_de_medida, '-') AS unidade_de_medida,
        preco_medio_revenda, desvio_padrao_revenda, preco_minimo_revenda, preco_maximo_revenda,
        NULLIF(preco_medio_distribuicao, '-') AS preco_medio_distribuicao,
        NULLIF(margem_media_revenda, '-') AS margem_media_revenda
    FROM sheet_rows) d WHERE produto IN ('GASOLINA COMUM', 'GASOLINA ADITIVADA', 'ETANOL HIDRATADO', 'OLEO DIESEL', 'OLEO DIESEL S10'))
    SELECT 'unidade_de_medida' AS coluna, 'not_null' AS regra, count(*) FILTER (WHERE unidade_de_medida IS NULL) AS falhas, count(*) AS linhas, count(*) FILTER (WHERE unidade_de_medida IS NULL) = 0 AS passa FROM c
    UNION ALL
    SELECT 'produto' AS coluna, 'not_null' AS regra, count(*) FILTER (WHERE produto IS NULL) AS falhas, count(*) AS linhas, count(*) FILTER (WHERE produto IS NULL) = 0 AS passa FROM c
    UNION ALL
    SELECT 'estado' AS coluna, 'not_null' AS regra, count(*) FILTER (WHERE estado IS NULL) AS falhas, count(*) AS linhas, count(*) FILTER (WHERE estado IS NULL) = 0 AS passa FROM c
    UNION ALL
    SELECT 'data_inicial' AS coluna, 'not_null' AS regra, count(*) FILTER (WHERE data_inicial IS NULL) AS falhas, count(*) AS linhas, count(*) FILTER (WHERE data_inicial IS NULL) = 0 AS passa FROM c
    UNION ALL
    SELECT 'preco_medio_revenda' AS coluna, 'not_null' AS regra, count(*) FILTER (WHERE preco_medio_revenda IS NULL OR isnan(preco_medio_revenda)) AS falhas, count(*) AS linhas, count(*) FILTER (WHERE preco_medio_revenda IS NULL OR isnan(preco_medio_revenda)) = 0 AS passa FROM c
    UNION ALL
    SELECT 'unidade_de_medida' AS coluna, 'in_set' AS regra, count(*) FILTER (WHERE unidade_de_medida IS NOT NULL AND unidade_de_medida NOT IN ('R$/l')) AS falhas, count(*) AS linhas, count(*) FILTER (WHERE unidade_de_medida IS NOT NULL AND unidade_de_medida NOT IN ('R$/l')) = 0 AS passa FROM c
    UNION ALL
    SELECT 'produto' AS coluna, 'in_set' AS regra, count(*) FILTER (WHERE produto IS NOT NULL AND produto NOT IN ('GASOLINA COMUM', 'GASOLINA ADITIVADA', 'ETANOL HIDRATADO', 'OLEO DIESEL', 'OLEO DIESEL S10')) AS falhas, count(*) AS linhas, count(*) FILTER (WHERE produto IS NOT NULL AND produto NOT IN ('GASOLINA COMUM', 'GASOLINA ADITIVADA', 'ETANOL HIDRATADO', 'OLEO DIESEL', 'OLEO DIESEL S10')) = 0 AS passa FROM c
    UNION ALL
    SELECT 'estado' AS coluna, 'in_set' AS regra, count(*) FILTER (WHERE estado IS NOT NULL AND estado NOT IN ('ACRE', 'ALAGOAS', 'AMAPA', 'AMAZONAS', 'BAHIA', 'CEARA', 'DISTRITO FEDERAL',
    'ESPIRITO SANTO', 'GOIAS', 'MARANHAO', 'MATO GROSSO', 'MATO GROSSO DO SUL', 'MINAS GERAIS',
    'PARA', 'PARAIBA', 'PARANA', 'PERNAMBUCO', 'PIAUI', 'RIO DE JANEIRO', 'RIO GRANDE DO NORTE',
    'RIO GRANDE DO SUL', 'RONDONIA', 'RORAIMA', 'SANTA CATARINA', 'SAO PAULO', 'SERGIPE', 'TOCANTINS')) AS falhas, count(*) AS linhas, count(*) FILTER (WHERE estado IS NOT NULL AND estado NOT IN ('ACRE', 'ALAGOAS', 'AMAPA', 'AMAZONAS', 'BAHIA', 'CEARA', 'DISTRITO FEDERAL',
    'ESPIRITO SANTO', 'GOIAS', 'MARANHAO', 'MATO GROSSO', 'MATO GROSSO DO SUL', 'MINAS GERAIS',
    'PARA', 'PARAIBA', 'PARANA', 'PERNAMBUCO', 'PIAUI', 'RIO DE JANEIRO', 'RIO GRANDE DO NORTE',
    'RIO GRANDE DO SUL', 'RONDONIA', 'RORAIMA', 'SANTA CATARINA', 'SAO PAULO', 'SERGIPE', 'TOCANTINS')) = 0 AS passa FROM c
    UNION ALL
    SELECT 'preco_medio_revenda' AS coluna, 'greater_than_0' AS regra, count(*) FILTER (WHERE preco_medio_revenda IS NOT NULL AND NOT isnan(preco_medio_revenda) AND NOT (preco_medio_revenda > 0)) AS falhas, count(*) AS linhas, count(*) FILTER (WHERE preco_medio_revenda IS NOT NULL AND NOT isnan(preco_medio_revenda) AND NOT (preco_medio_revenda > 0)) = 0 AS passa FROM c
