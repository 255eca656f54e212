-- The fact left-joined to the calendar dimension on week start.
WITH cal AS (SELECT CAST(d AS DATE) AS data, CAST(year(d) AS BIGINT) AS ano, CAST(month(d) AS BIGINT) AS mes,
        CAST(strftime(d, '%U') AS BIGINT) AS semana, CAST(quarter(d) AS BIGINT) AS trimestre, strftime(d, '%A') AS dia_semana
    FROM generate_series(TIMESTAMP '2012-12-30', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) t(d))
    SELECT f.*, c.ano, c.mes, c.semana, c.trimestre, c.dia_semana
    FROM staged_prices f LEFT JOIN cal c ON c.data = f.data_inicial
