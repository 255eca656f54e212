-- Landing lines later than the stored mark at 00:00.
SELECT * FROM sheet_rows WHERE data_inicial > CAST((SELECT COALESCE(MAX(ultima_data_carregada), DATE '2012-12-29') FROM load_control) AS TIMESTAMP)
