-- The three dearest states for regular petrol per year.
SELECT ano, row_number() OVER (PARTITION BY ano ORDER BY preco_medio DESC NULLS LAST, estado ASC) AS posicao, estado, preco_medio
    FROM (SELECT CAST(year(data_inicial) AS BIGINT) AS ano, estado, avg(preco_medio_revenda) AS preco_medio
          FROM staged_prices WHERE produto = 'GASOLINA COMUM' GROUP BY 1, 2)
    QUALIFY posicao <= 3
