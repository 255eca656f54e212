-- Mean North-minus-South gap before and after 2023-01-01.
WITH g AS (SELECT data_inicial, norte, sul, norte - sul AS diferenca FROM (
        SELECT data_inicial,
            avg(preco_medio_revenda) FILTER (WHERE regiao = 'NORTE') AS norte,
            avg(preco_medio_revenda) FILTER (WHERE regiao = 'SUL') AS sul,
            count(*) FILTER (WHERE regiao = 'NORTE') AS na, count(*) FILTER (WHERE regiao = 'SUL') AS nb
        FROM staged_prices WHERE produto = 'GASOLINA COMUM' GROUP BY data_inicial)
    WHERE na > 0 AND nb > 0)
    SELECT 'antes' AS periodo, count(*) FILTER (WHERE data_inicial < DATE '2023-01-01') AS semanas,
        avg(diferenca) FILTER (WHERE data_inicial < DATE '2023-01-01') AS diferenca_media FROM g
    UNION ALL
    SELECT 'depois', count(*) FILTER (WHERE data_inicial >= DATE '2023-01-01'),
        avg(diferenca) FILTER (WHERE data_inicial >= DATE '2023-01-01') FROM g
