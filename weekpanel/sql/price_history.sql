-- Versions of each valid survey row over the workbooks that delivered it, in order of landing.
WITH c AS (SELECT * FROM (SELECT file_id, sheet_row, data_inicial, data_final,
        NULLIF(regiao, '-') AS regiao, NULLIF(estado, '-') AS estado, NULLIF(produto, '-') AS produto,
        numero_de_postos_pesquisados, NULLIF(unidade_de_medida, '-') AS unidade_de_medida,
        preco_medio_revenda, desvio_padrao_revenda, preco_minimo_revenda, preco_maximo_revenda,
        NULLIF(preco_medio_distribuicao, '-') AS preco_medio_distribuicao,
        NULLIF(margem_media_revenda, '-') AS margem_media_revenda
    FROM sheet_rows) d WHERE produto IN ('GASOLINA COMUM', 'GASOLINA ADITIVADA', 'ETANOL HIDRATADO', 'OLEO DIESEL', 'OLEO DIESEL S10')),
lines AS (SELECT data_inicial, data_final, regiao, estado, produto, num_postos, unidade_medida, preco_medio_revenda, preco_medio_distribuicao, margem_media_revenda, _file, _landed FROM (
        SELECT CAST(data_inicial AS DATE) AS data_inicial, CAST(data_final AS DATE) AS data_final,
        regiao, estado, produto, numero_de_postos_pesquisados AS num_postos,
        upper(unidade_de_medida) AS unidade_medida,
        CASE WHEN isnan(preco_medio_revenda) THEN NULL ELSE preco_medio_revenda END AS preco_medio_revenda,
        CASE WHEN regexp_full_match(trim(preco_medio_distribuicao), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(trim(preco_medio_distribuicao) AS DECIMAL(38, 9)) END AS preco_medio_distribuicao,
        CASE WHEN regexp_full_match(trim(margem_media_revenda), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(trim(margem_media_revenda) AS DECIMAL(38, 9)) END AS margem_media_revenda,
            l.data_inicial AS _ts, w.landed_at AS _landed, l.file_id AS _file, l.sheet_row AS _row
        FROM c l JOIN workbook_files w ON w.file_id = l.file_id
        WHERE l.data_inicial IS NOT NULL AND unidade_de_medida = 'R$/l' AND preco_medio_revenda > 0 AND NOT isnan(preco_medio_revenda)
            AND estado IN ('ACRE', 'ALAGOAS', 'AMAPA', 'AMAZONAS', 'BAHIA', 'CEARA', 'DISTRITO FEDERAL', 'ESPIRITO SANTO',
    'GOIAS', 'MARANHAO', 'MATO GROSSO', 'MATO GROSSO DO SUL', 'MINAS GERAIS', 'PARA', 'PARAIBA', 'PARANA', 'PERNAMBUCO',
    'PIAUI', 'RIO DE JANEIRO', 'RIO GRANDE DO NORTE', 'RIO GRANDE DO SUL', 'RONDONIA', 'RORAIMA', 'SANTA CATARINA',
    'SAO PAULO', 'SERGIPE', 'TOCANTINS')
    ) QUALIFY row_number() OVER (
        PARTITION BY data_inicial, estado, produto, _file
        ORDER BY _ts DESC NULLS LAST, _landed DESC NULLS LAST, _file DESC NULLS LAST,
            num_postos DESC NULLS LAST, preco_medio_revenda DESC NULLS LAST,
            preco_medio_distribuicao DESC NULLS LAST, margem_media_revenda DESC NULLS LAST,
            _row DESC NULLS LAST) = 1),
marked AS (SELECT *, row_number() OVER arrival = 1
            OR data_final IS DISTINCT FROM lag(data_final) OVER arrival
            OR regiao IS DISTINCT FROM lag(regiao) OVER arrival
            OR num_postos IS DISTINCT FROM lag(num_postos) OVER arrival
            OR unidade_medida IS DISTINCT FROM lag(unidade_medida) OVER arrival
            OR preco_medio_revenda IS DISTINCT FROM lag(preco_medio_revenda) OVER arrival
            OR preco_medio_distribuicao IS DISTINCT FROM lag(preco_medio_distribuicao) OVER arrival
            OR margem_media_revenda IS DISTINCT FROM lag(margem_media_revenda) OVER arrival AS starts
    FROM lines WINDOW arrival AS (PARTITION BY data_inicial, estado, produto ORDER BY _landed, _file)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY data_inicial, estado, produto ORDER BY _landed, _file) AS versao FROM marked),
counted AS (SELECT *, count(*) OVER (PARTITION BY data_inicial, estado, produto, versao) AS entregas FROM numbered)
SELECT data_inicial, data_final, regiao, estado, produto, num_postos, unidade_medida, preco_medio_revenda, preco_medio_distribuicao, margem_media_revenda, versao, _file AS file_id, _landed AS desde,
    lead(_landed) OVER (PARTITION BY data_inicial, estado, produto ORDER BY versao) AS ate, entregas
FROM counted WHERE starts
