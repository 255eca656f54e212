-- The stored high-water mark, or the default date.
SELECT (SELECT COALESCE(MAX(ultima_data_carregada), DATE '2012-12-29') FROM load_control) AS marca
