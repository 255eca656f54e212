-- The three dearest states per product.
SELECT produto, row_number() OVER (PARTITION BY produto ORDER BY preco_medio DESC NULLS LAST, estado ASC) AS posicao, estado, preco_medio
    FROM (SELECT produto, estado, avg(preco_medio_revenda) AS preco_medio FROM staged_prices GROUP BY 1, 2)
    QUALIFY posicao <= 3
