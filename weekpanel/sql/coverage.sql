-- Rows, states, products, weeks and date span of the fact.
SELECT count(*) AS linhas, count(DISTINCT estado) AS estados, count(DISTINCT produto) AS produtos,
        count(DISTINCT data_inicial) AS semanas, min(data_inicial) AS inicio, max(data_inicial) AS fim
    FROM staged_prices
