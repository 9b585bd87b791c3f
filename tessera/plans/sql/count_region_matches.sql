-- Features per selectable name, country-wide and per province.
SELECT 0 AS admin_level, CAST(NULL AS VARCHAR) AS parent_name, 'Republik Sundara' AS region_name, CAST(1 AS BIGINT) AS match_count
UNION ALL
SELECT 1, NULL, ADM1_NAME, count(*) FROM gaul_level1 WHERE ADM0_NAME = 'Republik Sundara' GROUP BY ADM1_NAME
UNION ALL
SELECT 2, NULL, ADM2_NAME, count(*) FROM gaul_level2 WHERE ADM0_NAME = 'Republik Sundara' GROUP BY ADM2_NAME
UNION ALL
SELECT 2, ADM1_NAME, ADM2_NAME, count(*) FROM gaul_level2 WHERE ADM0_NAME = 'Republik Sundara' GROUP BY ADM1_NAME, ADM2_NAME
