-- Selectable names of the country, its provinces and districts.
SELECT * FROM (
    SELECT 0 AS admin_level, CAST(NULL AS VARCHAR) AS parent_name, 'Republik Sundara' AS region_name
    UNION
    SELECT DISTINCT 1, CAST(NULL AS VARCHAR), ADM1_NAME FROM gaul_level1 WHERE ADM0_NAME = 'Republik Sundara'
    UNION
    SELECT DISTINCT 2, ADM1_NAME, ADM2_NAME FROM gaul_level2 WHERE ADM0_NAME = 'Republik Sundara'
)
ORDER BY admin_level, parent_name NULLS FIRST, region_name COLLATE "C"
