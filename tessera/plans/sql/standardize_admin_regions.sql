-- Standard region fields of the country's provinces and districts.
SELECT ADM0_NAME AS country, ADM1_NAME AS region_name, printf('%.0f', ADM1_CODE) AS region_id,
       printf('%.0f', ADM1_CODE) AS gaul_code, 1 AS admin_level, CAST(NULL AS VARCHAR) AS parent_name
FROM gaul_level1 WHERE ADM0_NAME = 'Republik Sundara'
UNION ALL
SELECT ADM0_NAME, ADM2_NAME, printf('%.0f', ADM2_CODE), printf('%.0f', ADM2_CODE), 2, ADM1_NAME
FROM gaul_level2 WHERE ADM0_NAME = 'Republik Sundara'
