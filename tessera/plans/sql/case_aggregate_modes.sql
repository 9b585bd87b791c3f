-- Monthly per-district mean, maximum and minimum of reported counts.
WITH clean AS (
    SELECT report_id, facility_id,
           CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS source_date,
           district AS region_name,
           lower(trim(regexp_replace(district, '[\s\x0B\x{85}\p{Z}]+', ' ', 'g'))) AS region_name_key,
           CASE WHEN regexp_full_match(trim(dengue_cases), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN CAST(trim(dengue_cases) AS DOUBLE) END AS dengue_cases
    FROM (SELECT DISTINCT * FROM dengue_reports)
    WHERE date IS NOT NULL AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
), districts AS (SELECT printf('%.0f', ADM2_CODE) AS region_id, ADM2_NAME AS region_name FROM gaul_level2 WHERE ADM0_NAME = 'Republik Sundara'), months AS (SELECT CAST(t AS DATE) AS period_start FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) s(t)),
agg AS (
    SELECT region_name_key, greatest(CAST(date_trunc('month', source_date) AS DATE), DATE '2023-01-01') AS period_start,
           avg(dengue_cases) AS dengue_cases_mean, max(dengue_cases) AS dengue_cases_max,
           min(dengue_cases) AS dengue_cases_min
    FROM clean WHERE source_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' AND region_name_key IS NOT NULL GROUP BY ALL
)
SELECT d.region_id, m.period_start, a.dengue_cases_mean, a.dengue_cases_max, a.dengue_cases_min
FROM districts d CROSS JOIN months m
LEFT JOIN agg a ON a.region_name_key = lower(trim(regexp_replace(d.region_name, '[\s\x0B\x{85}\p{Z}]+', ' ', 'g'))) AND a.period_start = m.period_start
