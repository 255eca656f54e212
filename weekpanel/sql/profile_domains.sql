-- Distinct values per text column: all if at most 30, else the first and last five.
SELECT coluna, distintos, CASE WHEN distintos <= 30 THEN v ELSE list_slice(v, 1, 5) || list_slice(v, distintos - 4, distintos) END AS valores FROM (
    SELECT 'regiao' AS coluna, count(DISTINCT regiao) AS distintos, COALESCE(list_sort(list_distinct(list(regiao) FILTER (WHERE regiao IS NOT NULL))), []) AS v FROM sheet_rows
    UNION ALL
    SELECT 'estado' AS coluna, count(DISTINCT estado) AS distintos, COALESCE(list_sort(list_distinct(list(estado) FILTER (WHERE estado IS NOT NULL))), []) AS v FROM sheet_rows
    UNION ALL
    SELECT 'produto' AS coluna, count(DISTINCT produto) AS distintos, COALESCE(list_sort(list_distinct(list(produto) FILTER (WHERE produto IS NOT NULL))), []) AS v FROM sheet_rows
    UNION ALL
    SELECT 'unidade_de_medida' AS coluna, count(DISTINCT unidade_de_medida) AS distintos, COALESCE(list_sort(list_distinct(list(unidade_de_medida) FILTER (WHERE unidade_de_medida IS NOT NULL))), []) AS v FROM sheet_rows
    UNION ALL
    SELECT 'preco_medio_distribuicao' AS coluna, count(DISTINCT preco_medio_distribuicao) AS distintos, COALESCE(list_sort(list_distinct(list(preco_medio_distribuicao) FILTER (WHERE preco_medio_distribuicao IS NOT NULL))), []) AS v FROM sheet_rows
    UNION ALL
    SELECT 'margem_media_revenda' AS coluna, count(DISTINCT margem_media_revenda) AS distintos, COALESCE(list_sort(list_distinct(list(margem_media_revenda) FILTER (WHERE margem_media_revenda IS NOT NULL))), []) AS v FROM sheet_rows
)
