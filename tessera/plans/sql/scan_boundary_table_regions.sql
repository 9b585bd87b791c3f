-- A boundary table as custom regions named by ADM2_NAME, filtered on the country.
SELECT ADM2_CODE, 'Republik Sundara' AS country, ADM2_NAME AS region_name, ADM2_NAME AS region_id,
       ADM2_NAME AS gaul_code, 3 AS admin_level
FROM gaul_level2 WHERE ADM0_NAME = 'Republik Sundara'
