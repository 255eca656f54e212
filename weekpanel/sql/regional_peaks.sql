-- Per region, the dearest month; ties to the earliest.
SELECT regiao, ano, mes, preco_medio FROM (SELECT regiao, CAST(year(data_inicial) AS BIGINT) AS ano, CAST(month(data_inicial) AS BIGINT) AS mes,
        avg(preco_medio_revenda) AS preco_medio, count(*) AS linhas
    FROM staged_prices WHERE produto = 'GASOLINA COMUM' AND regiao IS NOT NULL GROUP BY 1, 2, 3)
    QUALIFY row_number() OVER (PARTITION BY regiao ORDER BY preco_medio DESC NULLS LAST, ano, mes) = 1
