-- Weekly ethanol price over regular petrol price, per state and year, with the earliest best week.
WITH r AS (SELECT e.estado, year(e.data_inicial) AS ano, e.data_inicial, e.preco_medio_revenda / g.preco_medio_revenda AS razao
    FROM staged_prices e JOIN staged_prices g USING (data_inicial, estado)
    WHERE e.produto = 'ETANOL HIDRATADO' AND g.produto = 'GASOLINA COMUM'
        AND e.preco_medio_revenda > 0 AND g.preco_medio_revenda > 0
        AND NOT isnan(e.preco_medio_revenda) AND NOT isnan(g.preco_medio_revenda))
SELECT estado, ano, count(*) AS semanas, avg(razao) AS razao_media, min(razao) AS razao_minima,
    first(data_inicial ORDER BY razao, data_inicial) AS melhor_semana
FROM r GROUP BY estado, ano
