-- The three states with the highest mean regular petrol price.
SELECT row_number() OVER (ORDER BY preco_medio DESC NULLS LAST, estado ASC) AS posicao, estado, preco_medio
    FROM (SELECT estado, avg(preco_medio_revenda) AS preco_medio FROM staged_prices WHERE produto = 'GASOLINA COMUM' GROUP BY estado)
    QUALIFY posicao <= 3
