-- Each kept report with its week of the 2023-2024 calendar.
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
)
SELECT report_id, source_date, (DATE '2023-01-01' + CAST(floor(datediff('day', DATE '2023-01-01', source_date) / 7) * 7 AS INTEGER)) AS period_start,
       least((DATE '2023-01-01' + CAST(floor(datediff('day', DATE '2023-01-01', source_date) / 7) * 7 AS INTEGER)) + 6, DATE '2024-12-31') AS period_end
FROM clean WHERE source_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
