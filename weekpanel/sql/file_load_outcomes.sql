-- Per landed workbook, what the arrival-order load from the current state did with it.
WITH RECURSIVE
    c AS (SELECT file_id, sheet_row, data_inicial, data_final,
        NULLIF(regiao, '-') AS regiao, NULLIF(estado, '-') AS estado, NULLIF(produto, '-') AS produto,
        numero_de_postos_pesquisados, NULLIF(unidade_de_medida, '-') AS unidade_de_medida,
        preco_medio_revenda, desvio_padrao_revenda, preco_minimo_revenda, preco_maximo_revenda,
        NULLIF(preco_medio_distribuicao, '-') AS preco_medio_distribuicao,
        NULLIF(margem_media_revenda, '-') AS margem_media_revenda
    FROM sheet_rows),
    f AS (SELECT file_id, row_number() OVER (ORDER BY landed_at, file_id) AS ordem FROM workbook_files),
    s AS (SELECT f.file_id, f.ordem, count(c.file_id) AS linhas,
            max(c.data_inicial) FILTER (WHERE c.produto IN ('GASOLINA COMUM', 'GASOLINA ADITIVADA', 'ETANOL HIDRATADO', 'OLEO DIESEL', 'OLEO DIESEL S10') AND c.data_inicial IS NOT NULL) AS m,
            max(c.data_inicial) FILTER (WHERE c.produto IN ('GASOLINA COMUM', 'GASOLINA ADITIVADA', 'ETANOL HIDRATADO', 'OLEO DIESEL', 'OLEO DIESEL S10') AND c.data_inicial IS NOT NULL AND (c.unidade_de_medida IS NULL OR c.produto IS NULL OR c.estado IS NULL OR c.data_inicial IS NULL
        OR c.preco_medio_revenda IS NULL OR isnan(c.preco_medio_revenda)
        OR c.unidade_de_medida NOT IN ('R$/l') OR c.produto NOT IN ('GASOLINA COMUM', 'GASOLINA ADITIVADA', 'ETANOL HIDRATADO', 'OLEO DIESEL', 'OLEO DIESEL S10')
        OR c.estado NOT IN ('ACRE', 'ALAGOAS', 'AMAPA', 'AMAZONAS', 'BAHIA', 'CEARA', 'DISTRITO FEDERAL',
    'ESPIRITO SANTO', 'GOIAS', 'MARANHAO', 'MATO GROSSO', 'MATO GROSSO DO SUL', 'MINAS GERAIS',
    'PARA', 'PARAIBA', 'PARANA', 'PERNAMBUCO', 'PIAUI', 'RIO DE JANEIRO', 'RIO GRANDE DO NORTE',
    'RIO GRANDE DO SUL', 'RONDONIA', 'RORAIMA', 'SANTA CATARINA', 'SAO PAULO', 'SERGIPE', 'TOCANTINS')
        OR NOT (c.preco_medio_revenda > 0))) AS a
        FROM f LEFT JOIN c ON c.file_id = f.file_id GROUP BY f.file_id, f.ordem),
    r(ordem, antes, depois) AS (
        SELECT CAST(0 AS BIGINT), CAST(NULL AS DATE), (SELECT COALESCE(MAX(ultima_data_carregada), DATE '2012-12-29') FROM load_control)
        UNION ALL
        SELECT s.ordem, r.depois,
            CASE WHEN s.m > CAST(r.depois AS TIMESTAMP) AND (s.a IS NULL OR s.a <= CAST(r.depois AS TIMESTAMP))
                 THEN CAST(s.m AS DATE) ELSE r.depois END
        FROM r JOIN s ON s.ordem = r.ordem + 1),
    o AS (SELECT s.ordem, s.file_id, s.linhas, r.antes, r.depois AS marca_apos,
            CASE WHEN s.m IS NULL OR s.m <= CAST(r.antes AS TIMESTAMP) THEN 'skipped'
                 WHEN s.a > CAST(r.antes AS TIMESTAMP) THEN 'rejected' ELSE 'loaded' END AS situacao,
            strftime(CAST(s.m AS DATE), '%Y-%m-%d') AS m_day
        FROM s JOIN r ON r.ordem = s.ordem),
    lines AS (SELECT c.*, o.ordem FROM c JOIN o ON o.file_id = c.file_id
        WHERE o.situacao = 'loaded' AND c.data_inicial > CAST(o.antes AS TIMESTAMP) AND c.produto IN ('GASOLINA COMUM', 'GASOLINA ADITIVADA', 'ETANOL HIDRATADO', 'OLEO DIESEL', 'OLEO DIESEL S10')),
    src AS (SELECT data_inicial, data_final, regiao, estado, produto, num_postos, unidade_medida, preco_medio_revenda, preco_medio_distribuicao, margem_media_revenda FROM (
        SELECT CAST(data_inicial AS DATE) AS data_inicial, CAST(data_final AS DATE) AS data_final,
        regiao, estado, produto, numero_de_postos_pesquisados AS num_postos,
        upper(unidade_de_medida) AS unidade_medida,
        CASE WHEN isnan(preco_medio_revenda) THEN NULL ELSE preco_medio_revenda END AS preco_medio_revenda,
        CASE WHEN regexp_full_match(trim(preco_medio_distribuicao), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(trim(preco_medio_distribuicao) AS DECIMAL(38, 9)) END AS preco_medio_distribuicao,
        CASE WHEN regexp_full_match(trim(margem_media_revenda), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(trim(margem_media_revenda) AS DECIMAL(38, 9)) END AS margem_media_revenda,
            l.data_inicial AS _ts, w.landed_at AS _landed, l.file_id AS _file, l.sheet_row AS _row, l.ordem AS _ordem
        FROM lines l LEFT JOIN workbook_files w ON w.file_id = l.file_id
    ) QUALIFY row_number() OVER (
        PARTITION BY data_inicial, estado, produto
        ORDER BY _ordem DESC, _ts DESC NULLS LAST, _landed DESC NULLS LAST, _file DESC NULLS LAST,
            num_postos DESC NULLS LAST, preco_medio_revenda DESC NULLS LAST,
            preco_medio_distribuicao DESC NULLS LAST, margem_media_revenda DESC NULLS LAST,
            _row DESC NULLS LAST) = 1)
    SELECT o.ordem, o.file_id, o.linhas,
        count(c.file_id) FILTER (WHERE c.data_inicial > CAST(o.antes AS TIMESTAMP)) AS novas,
        count(c.file_id) FILTER (WHERE c.data_inicial > CAST(o.antes AS TIMESTAMP) AND c.produto IN ('GASOLINA COMUM', 'GASOLINA ADITIVADA', 'ETANOL HIDRATADO', 'OLEO DIESEL', 'OLEO DIESEL S10')) AS limpas,
        CAST(COALESCE(sum(
            CASE WHEN c.data_inicial > CAST(o.antes AS TIMESTAMP) AND c.produto IN ('GASOLINA COMUM', 'GASOLINA ADITIVADA', 'ETANOL HIDRATADO', 'OLEO DIESEL', 'OLEO DIESEL S10') THEN
                (c.unidade_de_medida IS NULL)::INT + (c.produto IS NULL)::INT + (c.estado IS NULL)::INT
                + (c.data_inicial IS NULL)::INT + (c.preco_medio_revenda IS NULL OR isnan(c.preco_medio_revenda))::INT
                + (c.unidade_de_medida IS NOT NULL AND c.unidade_de_medida NOT IN ('R$/l'))::INT
                + (c.produto IS NOT NULL AND c.produto NOT IN ('GASOLINA COMUM', 'GASOLINA ADITIVADA', 'ETANOL HIDRATADO', 'OLEO DIESEL', 'OLEO DIESEL S10'))::INT
                + (c.estado IS NOT NULL AND c.estado NOT IN ('ACRE', 'ALAGOAS', 'AMAPA', 'AMAZONAS', 'BAHIA', 'CEARA', 'DISTRITO FEDERAL',
    'ESPIRITO SANTO', 'GOIAS', 'MARANHAO', 'MATO GROSSO', 'MATO GROSSO DO SUL', 'MINAS GERAIS',
    'PARA', 'PARAIBA', 'PARANA', 'PERNAMBUCO', 'PIAUI', 'RIO DE JANEIRO', 'RIO GRANDE DO NORTE',
    'RIO GRANDE DO SUL', 'RONDONIA', 'RORAIMA', 'SANTA CATARINA', 'SAO PAULO', 'SERGIPE', 'TOCANTINS'))::INT
                + (c.preco_medio_revenda IS NOT NULL AND NOT isnan(c.preco_medio_revenda) AND NOT (c.preco_medio_revenda > 0))::INT
            ELSE 0 END), 0) AS BIGINT) AS falhas,
        o.situacao, o.marca_apos, CASE WHEN o.situacao = 'loaded' THEN o.m_day END AS pasta
    FROM o LEFT JOIN c ON c.file_id = o.file_id
    GROUP BY o.ordem, o.file_id, o.linhas, o.antes, o.situacao, o.marca_apos, o.m_day
