-- Landing lines with the dash placeholder turned into NULL in every text column.
SELECT file_id, sheet_row, data_inicial, data_final,
        NULLIF(regiao, '-') AS regiao, NULLIF(estado, '-') AS estado, NULLIF(produto, '-') AS produto,
        numero_de_postos_pesquisados, NULLIF(unidade_de_medida, '-') AS unidade_de_medida,
        preco_medio_revenda, desvio_padrao_revenda, preco_minimo_revenda, preco_maximo_revenda,
        NULLIF(preco_medio_distribuicao, '-') AS preco_medio_distribuicao,
        NULLIF(margem_media_revenda, '-') AS margem_media_revenda
    FROM sheet_rows
