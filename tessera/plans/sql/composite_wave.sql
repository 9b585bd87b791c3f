-- Mean wave height and period per cell and month.
WITH cur AS (SELECT ix, iy, ts, CASE WHEN isnan(significant_height_of_combined_wind_waves_and_swell) THEN NULL ELSE significant_height_of_combined_wind_waves_and_swell END AS significant_height_of_combined_wind_waves_and_swell, CASE WHEN isnan(mean_wave_period) THEN NULL ELSE mean_wave_period END AS mean_wave_period, ingest_ts
    FROM (SELECT *, row_number() OVER (PARTITION BY ix, iy, ts ORDER BY ingest_ts DESC) AS rn
          FROM era5_wave WHERE ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2025-01-01')
    WHERE rn = 1)
SELECT ix, iy, greatest(CAST(date_trunc('month', CAST(ts AS DATE)) AS DATE), DATE '2023-01-01') AS period_start,
       avg(significant_height_of_combined_wind_waves_and_swell) AS wave_sig_height_m,
       avg(mean_wave_period) AS wave_mean_period_s
FROM cur GROUP BY ALL
