-- Weekly North minus South mean regular petrol price.
SELECT data_inicial, norte, sul, norte - sul AS diferenca FROM (
        SELECT data_inicial,
            avg(preco_medio_revenda) FILTER (WHERE regiao = 'NORTE') AS norte,
            avg(preco_medio_revenda) FILTER (WHERE regiao = 'SUL') AS sul,
            count(*) FILTER (WHERE regiao = 'NORTE') AS na, count(*) FILTER (WHERE regiao = 'SUL') AS nb
        FROM staged_prices WHERE produto = 'GASOLINA COMUM' GROUP BY data_inicial)
    WHERE na > 0 AND nb > 0
