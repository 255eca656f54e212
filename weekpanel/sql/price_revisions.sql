-- Survey keys with more than one valid retail price among at least two deliveries.
SELECT CAST(data_inicial AS DATE) AS data_inicial, estado, produto,
    count(DISTINCT file_id) AS entregas, count(DISTINCT preco_medio_revenda) AS precos,
    min(preco_medio_revenda) AS minimo, max(preco_medio_revenda) AS maximo
FROM sheet_rows
WHERE produto IN ('GASOLINA COMUM', 'GASOLINA ADITIVADA', 'ETANOL HIDRATADO', 'OLEO DIESEL', 'OLEO DIESEL S10')
    AND estado IN (SELECT estado FROM staged_prices)
    AND unidade_de_medida IN ('R$/l') AND data_inicial IS NOT NULL
    AND preco_medio_revenda > 0 AND NOT isnan(preco_medio_revenda)
GROUP BY 1, 2, 3
HAVING count(DISTINCT preco_medio_revenda) > 1 AND count(DISTINCT file_id) > 1
