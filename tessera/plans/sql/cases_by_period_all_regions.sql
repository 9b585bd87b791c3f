-- Country-wide weekly case totals given to every district.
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
), districts AS (SELECT printf('%.0f', ADM2_CODE) AS region_id, ADM2_NAME AS region_name FROM gaul_level2 WHERE ADM0_NAME = 'Republik Sundara'), weeks AS (SELECT CAST(t AS DATE) AS period_start FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 7 DAY) s(t)),
agg AS (
    SELECT (DATE '2023-01-01' + CAST(floor(datediff('day', DATE '2023-01-01', source_date) / 7) * 7 AS INTEGER)) AS period_start, coalesce(sum(dengue_cases), 0.0) AS dengue_cases
    FROM clean WHERE source_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' GROUP BY ALL
)
SELECT d.region_id, w.period_start, a.dengue_cases
FROM districts d CROSS JOIN weeks w LEFT JOIN agg a ON a.period_start = w.period_start
