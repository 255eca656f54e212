-- The ten largest month-on-month moves.
SELECT row_number() OVER (ORDER BY abs(variacao) DESC, regiao, ano, mes) AS posicao,
        regiao, ano, mes, preco_medio, variacao, variacao_pct
    FROM (SELECT regiao, ano, mes, preco_medio,
        preco_medio - lag(preco_medio) OVER w AS variacao,
        (preco_medio - lag(preco_medio) OVER w) / lag(preco_medio) OVER w * 100 AS variacao_pct
    FROM (SELECT regiao, CAST(year(data_inicial) AS BIGINT) AS ano, CAST(month(data_inicial) AS BIGINT) AS mes,
        avg(preco_medio_revenda) AS preco_medio, count(*) AS linhas
    FROM staged_prices WHERE produto = 'GASOLINA COMUM' AND regiao IS NOT NULL GROUP BY 1, 2, 3) WINDOW w AS (PARTITION BY regiao ORDER BY ano, mes)) WHERE variacao IS NOT NULL
    QUALIFY posicao <= 10
