-- Each observed rainfall day with its weekly and monthly period.
WITH days AS (SELECT DISTINCT CAST(ts AS DATE) AS source_date FROM chirps_rain WHERE ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2025-01-01')
SELECT 'weekly' AS frequency, (DATE '2023-01-01' + CAST(floor(datediff('day', DATE '2023-01-01', source_date) / 7) * 7 AS INTEGER)) AS period_start,
       least((DATE '2023-01-01' + CAST(floor(datediff('day', DATE '2023-01-01', source_date) / 7) * 7 AS INTEGER)) + 6, DATE '2024-12-31') AS period_end, source_date FROM days
UNION ALL
SELECT 'monthly', greatest(CAST(date_trunc('month', source_date) AS DATE), DATE '2023-01-01'),
       least(CAST(last_day(greatest(CAST(date_trunc('month', source_date) AS DATE), DATE '2023-01-01')) AS DATE), DATE '2024-12-31'), source_date FROM days
