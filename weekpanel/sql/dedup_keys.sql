-- Cleaned lines normalized to staging, one row per week, state and product.
WITH c AS (SELECT * FROM (SELECT file_id, sheet_row, data_inicial, data_final,
        NULLIF(regiao, '-') AS regiao, NULLIF(estado, '-') AS estado, NULLIF(produto, '-') AS produto,
        numero_de_postos_pesquisados, NULLIF(unidade_de_medida, '-') AS unidade_de_medida,
        preco_medio_revenda, desvio_padrao_revenda, preco_minimo_revenda, preco_maximo_revenda,
        NULLIF(preco_medio_distribuicao, '-') AS preco_medio_distribuicao,
        NULLIF(margem_media_revenda, '-') AS margem_media_revenda
    FROM sheet_rows) d WHERE produto IN ('GASOLINA COMUM', 'GASOLINA ADITIVADA', 'ETANOL HIDRATADO', 'OLEO DIESEL', 'OLEO DIESEL S10'))
SELECT data_inicial, data_final, regiao, estado, produto, num_postos, unidade_medida, preco_medio_revenda, preco_medio_distribuicao, margem_media_revenda FROM (
        SELECT CAST(data_inicial AS DATE) AS data_inicial, CAST(data_final AS DATE) AS data_final,
        regiao, estado, produto, numero_de_postos_pesquisados AS num_postos,
        upper(unidade_de_medida) AS unidade_medida,
        CASE WHEN isnan(preco_medio_revenda) THEN NULL ELSE preco_medio_revenda END AS preco_medio_revenda,
        CASE WHEN regexp_full_match(trim(preco_medio_distribuicao), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(trim(preco_medio_distribuicao) AS DECIMAL(38, 9)) END AS preco_medio_distribuicao,
        CASE WHEN regexp_full_match(trim(margem_media_revenda), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(trim(margem_media_revenda) AS DECIMAL(38, 9)) END AS margem_media_revenda,
            l.data_inicial AS _ts, w.landed_at AS _landed, l.file_id AS _file, l.sheet_row AS _row
        FROM c l LEFT JOIN workbook_files w ON w.file_id = l.file_id
    ) QUALIFY row_number() OVER (
        PARTITION BY data_inicial, estado, produto
        ORDER BY _ts DESC NULLS LAST, _landed DESC NULLS LAST, _file DESC NULLS LAST,
            num_postos DESC NULLS LAST, preco_medio_revenda DESC NULLS LAST,
            preco_medio_distribuicao DESC NULLS LAST, margem_media_revenda DESC NULLS LAST,
            _row DESC NULLS LAST) = 1
