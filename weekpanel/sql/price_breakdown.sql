-- Monthly retail price of each product beside its wholesale price and margin.
SELECT produto, year(data_inicial) AS ano, month(data_inicial) AS mes, count(*) AS linhas,
    avg(preco_medio_revenda) AS revenda, avg(preco_medio_distribuicao::DOUBLE) AS distribuicao,
    avg(margem_media_revenda::DOUBLE) AS margem,
    100 * avg(margem_media_revenda::DOUBLE) / nullif(avg(preco_medio_revenda), 0) AS margem_pct
FROM staged_prices
WHERE preco_medio_revenda IS NOT NULL AND NOT isnan(preco_medio_revenda)
    AND preco_medio_distribuicao IS NOT NULL AND margem_media_revenda IS NOT NULL
GROUP BY ALL
