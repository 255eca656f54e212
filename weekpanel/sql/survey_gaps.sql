-- Runs of missing weeks: every expected key is listed, and missing ones are grouped by their distance to a running number.
WITH span AS (SELECT min(data_inicial) AS a, max(data_inicial) AS z FROM staged_prices),
states AS (SELECT unnest(['ACRE', 'ALAGOAS', 'AMAPA', 'AMAZONAS', 'BAHIA', 'CEARA', 'DISTRITO FEDERAL', 'ESPIRITO SANTO',
    'GOIAS', 'MARANHAO', 'MATO GROSSO', 'MATO GROSSO DO SUL', 'MINAS GERAIS', 'PARA', 'PARAIBA', 'PARANA', 'PERNAMBUCO',
    'PIAUI', 'RIO DE JANEIRO', 'RIO GRANDE DO NORTE', 'RIO GRANDE DO SUL', 'RONDONIA', 'RORAIMA', 'SANTA CATARINA',
    'SAO PAULO', 'SERGIPE', 'TOCANTINS']) AS estado),
products AS (SELECT unnest(['GASOLINA COMUM', 'GASOLINA ADITIVADA', 'ETANOL HIDRATADO', 'OLEO DIESEL', 'OLEO DIESEL S10']) AS produto),
weeks AS (SELECT unnest(generate_series(a, z, INTERVAL 7 DAY))::DATE AS semana FROM span),
missing AS (
    SELECT estado, produto, semana FROM states, products, weeks
    WHERE (estado, produto, semana) NOT IN (SELECT (estado, produto, data_inicial) FROM staged_prices
        WHERE estado IS NOT NULL AND produto IS NOT NULL AND data_inicial IS NOT NULL)),
runs AS (SELECT *, semana - 7 * row_number() OVER (PARTITION BY estado, produto ORDER BY semana)::INTEGER AS run FROM missing)
SELECT estado, produto, min(semana) AS inicio, max(semana) AS fim, count(*) AS semanas
FROM runs GROUP BY estado, produto, run
