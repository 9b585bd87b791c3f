-- Mean EVI per cell and month.
SELECT ix, iy, greatest(CAST(date_trunc('month', CAST(ts AS DATE)) AS DATE), DATE '2023-01-01') AS period_start, avg(CASE WHEN isnan(EVI) THEN NULL ELSE EVI END) AS evi_mean
FROM (SELECT DISTINCT ON (ix, iy, ts) * FROM modis_evi WHERE ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2025-01-01')
GROUP BY ALL
