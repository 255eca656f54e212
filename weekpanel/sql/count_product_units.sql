-- Lines per product and unit, both non-NULL.
SELECT produto, unidade_de_medida, count(*) AS contagem FROM sheet_rows
    WHERE produto IS NOT NULL AND unidade_de_medida IS NOT NULL
    GROUP BY produto, unidade_de_medida ORDER BY produto, unidade_de_medida
