-- Count, mean, sample deviation, min, interpolated quartiles and max per numeric column.
SELECT 'numero_de_postos_pesquisados' AS coluna, count(x) AS contagem, avg(x) AS media, stddev_samp(x) AS desvio, min(x) AS minimo,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS mediana, quantile_cont(x, 0.75) AS q3, max(x) AS maximo
    FROM (SELECT CASE WHEN isnan(CAST(numero_de_postos_pesquisados AS DOUBLE)) THEN NULL ELSE CAST(numero_de_postos_pesquisados AS DOUBLE) END AS x FROM sheet_rows)
UNION ALL
SELECT 'preco_medio_revenda' AS coluna, count(x) AS contagem, avg(x) AS media, stddev_samp(x) AS desvio, min(x) AS minimo,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS mediana, quantile_cont(x, 0.75) AS q3, max(x) AS maximo
    FROM (SELECT CASE WHEN isnan(CAST(preco_medio_revenda AS DOUBLE)) THEN NULL ELSE CAST(preco_medio_revenda AS DOUBLE) END AS x FROM sheet_rows)
UNION ALL
SELECT 'desvio_padrao_revenda' AS coluna, count(x) AS contagem, avg(x) AS media, stddev_samp(x) AS desvio, min(x) AS minimo,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS mediana, quantile_cont(x, 0.75) AS q3, max(x) AS maximo
    FROM (SELECT CASE WHEN isnan(CAST(desvio_padrao_revenda AS DOUBLE)) THEN NULL ELSE CAST(desvio_padrao_revenda AS DOUBLE) END AS x FROM sheet_rows)
UNION ALL
SELECT 'preco_minimo_revenda' AS coluna, count(x) AS contagem, avg(x) AS media, stddev_samp(x) AS desvio, min(x) AS minimo,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS mediana, quantile_cont(x, 0.75) AS q3, max(x) AS maximo
    FROM (SELECT CASE WHEN isnan(CAST(preco_minimo_revenda AS DOUBLE)) THEN NULL ELSE CAST(preco_minimo_revenda AS DOUBLE) END AS x FROM sheet_rows)
UNION ALL
SELECT 'preco_maximo_revenda' AS coluna, count(x) AS contagem, avg(x) AS media, stddev_samp(x) AS desvio, min(x) AS minimo,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS mediana, quantile_cont(x, 0.75) AS q3, max(x) AS maximo
    FROM (SELECT CASE WHEN isnan(CAST(preco_maximo_revenda AS DOUBLE)) THEN NULL ELSE CAST(preco_maximo_revenda AS DOUBLE) END AS x FROM sheet_rows)
