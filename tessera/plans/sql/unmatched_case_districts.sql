-- Normalised case district names that match no district of the country, with their weekly case totals summed and the number of weeks reported.
WITH clean AS (
    SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS source_date,
           lower(trim(regexp_replace(district, '[\s\x0B\x{85}\p{Z}]+', ' ', 'g'))) AS region_name_key,
           CASE WHEN regexp_full_match(trim(dengue_cases), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN CAST(trim(dengue_cases) AS DOUBLE) END AS dengue_cases
    FROM (SELECT DISTINCT report_id, facility_id, date, dengue_cases, district FROM dengue_reports)
    WHERE date IS NOT NULL AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
), agg AS (
    SELECT region_name_key, (DATE '2023-01-01' + CAST(floor(datediff('day', DATE '2023-01-01', source_date) / 7) * 7 AS INTEGER)) AS period_start,
           coalesce(sum(dengue_cases), 0.0) AS dengue_cases
    FROM clean WHERE source_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' AND region_name_key IS NOT NULL GROUP BY ALL
), keys AS (
    SELECT DISTINCT lower(trim(regexp_replace(ADM2_NAME, '[\s\x0B\x{85}\p{Z}]+', ' ', 'g'))) AS region_name_key
    FROM gaul_level2 WHERE ADM0_NAME = 'Republik Sundara'
)
SELECT region_name_key, sum(dengue_cases) AS dengue_cases, count(*) AS periods
FROM agg WHERE region_name_key NOT IN (SELECT region_name_key FROM keys WHERE region_name_key IS NOT NULL)
GROUP BY region_name_key
