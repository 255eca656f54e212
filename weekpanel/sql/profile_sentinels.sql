-- Placeholder tokens per text column of the raw landing.
SELECT * FROM (
    SELECT 'regiao' AS coluna, count(*) FILTER (WHERE regiao IN ('-', '--', 'N/A', 'n/a', 'NA', 'null', 'NULL', ' ', '')) AS contagem, COALESCE(list_slice(list_sort(list_distinct(list(regiao) FILTER (WHERE regiao IN ('-', '--', 'N/A', 'n/a', 'NA', 'null', 'NULL', ' ', '')))), 1, 3), []) AS exemplos FROM sheet_rows
    UNION ALL
    SELECT 'estado' AS coluna, count(*) FILTER (WHERE estado IN ('-', '--', 'N/A', 'n/a', 'NA', 'null', 'NULL', ' ', '')) AS contagem, COALESCE(list_slice(list_sort(list_distinct(list(estado) FILTER (WHERE estado IN ('-', '--', 'N/A', 'n/a', 'NA', 'null', 'NULL', ' ', '')))), 1, 3), []) AS exemplos FROM sheet_rows
    UNION ALL
    SELECT 'produto' AS coluna, count(*) FILTER (WHERE produto IN ('-', '--', 'N/A', 'n/a', 'NA', 'null', 'NULL', ' ', '')) AS contagem, COALESCE(list_slice(list_sort(list_distinct(list(produto) FILTER (WHERE produto IN ('-', '--', 'N/A', 'n/a', 'NA', 'null', 'NULL', ' ', '')))), 1, 3), []) AS exemplos FROM sheet_rows
    UNION ALL
    SELECT 'unidade_de_medida' AS coluna, count(*) FILTER (WHERE unidade_de_medida IN ('-', '--', 'N/A', 'n/a', 'NA', 'null', 'NULL', ' ', '')) AS contagem, COALESCE(list_slice(list_sort(list_distinct(list(unidade_de_medida) FILTER (WHERE unidade_de_medida IN ('-', '--', 'N/A', 'n/a', 'NA', 'null', 'NULL', ' ', '')))), 1, 3), []) AS exemplos FROM sheet_rows
    UNION ALL
    SELECT 'preco_medio_distribuicao' AS coluna, count(*) FILTER (WHERE preco_medio_distribuicao IN ('-', '--', 'N/A', 'n/a', 'NA', 'null', 'NULL', ' ', '')) AS contagem, COALESCE(list_slice(list_sort(list_distinct(list(preco_medio_distribuicao) FILTER (WHERE preco_medio_distribuicao IN ('-', '--', 'N/A', 'n/a', 'NA', 'null', 'NULL', ' ', '')))), 1, 3), []) AS exemplos FROM sheet_rows
    UNION ALL
    SELECT 'margem_media_revenda' AS coluna, count(*) FILTER (WHERE margem_media_revenda IN ('-', '--', 'N/A', 'n/a', 'NA', 'null', 'NULL', ' ', '')) AS contagem, COALESCE(list_slice(list_sort(list_distinct(list(margem_media_revenda) FILTER (WHERE margem_media_revenda IN ('-', '--', 'N/A', 'n/a', 'NA', 'null', 'NULL', ' ', '')))), 1, 3), []) AS exemplos FROM sheet_rows
) WHERE contagem > 0
