-- The fact copies staging row for row.
SELECT data_inicial, data_final, regiao, estado, produto, num_postos, unidade_medida, preco_medio_revenda, preco_medio_distribuicao, margem_media_revenda FROM staged_prices
