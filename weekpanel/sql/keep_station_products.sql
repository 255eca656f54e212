-- Landing lines of the five station fuels.
SELECT * FROM sheet_rows WHERE produto IN ('GASOLINA COMUM', 'GASOLINA ADITIVADA', 'ETANOL HIDRATADO', 'OLEO DIESEL', 'OLEO DIESEL S10')
