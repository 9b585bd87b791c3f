-- Latest delivery per cell and time.
SELECT ix, iy, ts, CASE WHEN isnan(significant_height_of_combined_wind_waves_and_swell) THEN NULL ELSE significant_height_of_combined_wind_waves_and_swell END AS significant_height_of_combined_wind_waves_and_swell, CASE WHEN isnan(mean_wave_period) THEN NULL ELSE mean_wave_period END AS mean_wave_period, ingest_ts
    FROM (SELECT *, row_number() OVER (PARTITION BY ix, iy, ts ORDER BY ingest_ts DESC) AS rn
          FROM era5_wave )
    WHERE rn = 1
