-- Total rainfall per cell and month.
WITH cur AS (SELECT ix, iy, ts, CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation, ingest_ts
    FROM (SELECT *, row_number() OVER (PARTITION BY ix, iy, ts ORDER BY ingest_ts DESC) AS rn
          FROM chirps_rain WHERE ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2025-01-01')
    WHERE rn = 1)
SELECT ix, iy, greatest(CAST(date_trunc('month', CAST(ts AS DATE)) AS DATE), DATE '2023-01-01') AS period_start, sum(precipitation) AS rainfall_chirps_mm
FROM cur GROUP BY ALL
