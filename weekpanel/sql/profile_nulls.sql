-- Real missing values per column with any, count and percentage (halves to even).
SELECT coluna, nulos, round_even(nulos / n * 100, 2) AS pct FROM (
    SELECT 'file_id' AS coluna, count(*) FILTER (WHERE file_id IS NULL) AS nulos, count(*) AS n FROM sheet_rows
    UNION ALL
    SELECT 'sheet_row' AS coluna, count(*) FILTER (WHERE sheet_row IS NULL) AS nulos, count(*) AS n FROM sheet_rows
    UNION ALL
    SELECT 'data_inicial' AS coluna, count(*) FILTER (WHERE data_inicial IS NULL) AS nulos, count(*) AS n FROM sheet_rows
    UNION ALL
    SELECT 'data_final' AS coluna, count(*) FILTER (WHERE data_final IS NULL) AS nulos, count(*) AS n FROM sheet_rows
    UNION ALL
    SELECT 'regiao' AS coluna, count(*) FILTER (WHERE regiao IS NULL) AS nulos, count(*) AS n FROM sheet_rows
    UNION ALL
    SELECT 'estado' AS coluna, count(*) FILTER (WHERE estado IS NULL) AS nulos, count(*) AS n FROM sheet_rows
    UNION ALL
    SELECT 'produto' AS coluna, count(*) FILTER (WHERE produto IS NULL) AS nulos, count(*) AS n FROM sheet_rows
    UNION ALL
    SELECT 'numero_de_postos_pesquisados' AS coluna, count(*) FILTER (WHERE numero_de_postos_pesquisados IS NULL) AS nulos, count(*) AS n FROM sheet_rows
    UNION ALL
    SELECT 'unidade_de_medida' AS coluna, count(*) FILTER (WHERE unidade_de_medida IS NULL) AS nulos, count(*) AS n FROM sheet_rows
    UNION ALL
    SELECT 'preco_medio_revenda' AS coluna, count(*) FILTER (WHERE preco_medio_revenda IS NULL OR isnan(preco_medio_revenda)) AS nulos, count(*) AS n FROM sheet_rows
    UNION ALL
    SELECT 'desvio_padrao_revenda' AS coluna, count(*) FILTER (WHERE desvio_padrao_revenda IS NULL OR isnan(desvio_padrao_revenda)) AS nulos, count(*) AS n FROM sheet_rows
    UNION ALL
    SELECT 'preco_minimo_revenda' AS coluna, count(*) FILTER (WHERE preco_minimo_revenda IS NULL OR isnan(preco_minimo_revenda)) AS nulos, count(*) AS n FROM sheet_rows
    UNION ALL
    SELECT 'preco_maximo_revenda' AS coluna, count(*) FILTER (WHERE preco_maximo_revenda IS NULL OR isnan(preco_maximo_revenda)) AS nulos, count(*) AS n FROM sheet_rows
    UNION ALL
    SELECT 'preco_medio_distribuicao' AS coluna, count(*) FILTER (WHERE preco_medio_distribuicao IS NULL) AS nulos, count(*) AS n FROM sheet_rows
    UNION ALL
    SELECT 'margem_media_revenda' AS coluna, count(*) FILTER (WHERE margem_media_revenda IS NULL) AS nulos, count(*) AS n FROM sheet_rows
) WHERE nulos > 0
