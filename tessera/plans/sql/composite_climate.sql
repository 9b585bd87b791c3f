-- Eight climate metrics per cell and month.
WITH cur AS (SELECT ix, iy, ts, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS temperature_2m, CASE WHEN isnan(dewpoint_temperature_2m) THEN NULL ELSE dewpoint_temperature_2m END AS dewpoint_temperature_2m, CASE WHEN isnan(u_component_of_wind_10m) THEN NULL ELSE u_component_of_wind_10m END AS u_component_of_wind_10m, CASE WHEN isnan(v_component_of_wind_10m) THEN NULL ELSE v_component_of_wind_10m END AS v_component_of_wind_10m, CASE WHEN isnan(mean_sea_level_pressure) THEN NULL ELSE mean_sea_level_pressure END AS mean_sea_level_pressure, CASE WHEN isnan(mean_surface_downward_short_wave_radiation_flux) THEN NULL ELSE mean_surface_downward_short_wave_radiation_flux END AS mean_surface_downward_short_wave_radiation_flux, ingest_ts
    FROM (SELECT *, row_number() OVER (PARTITION BY ix, iy, ts ORDER BY ingest_ts DESC) AS rn
          FROM era5_climate WHERE ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2025-01-01')
    WHERE rn = 1),
v AS (SELECT ix, iy, greatest(CAST(date_trunc('month', CAST(ts AS DATE)) AS DATE), DATE '2023-01-01') AS period_start, temperature_2m AS t, dewpoint_temperature_2m AS d,
             u_component_of_wind_10m AS u, v_component_of_wind_10m AS w,
             mean_sea_level_pressure AS p, mean_surface_downward_short_wave_radiation_flux AS r FROM cur)
SELECT ix, iy, period_start,
       avg(t - 273.15) AS climate_temp_mean_c, min(t - 273.15) AS climate_temp_min_c,
       max(t - 273.15) AS climate_temp_max_c, avg(d - 273.15) AS climate_dewpoint_mean_c,
       CASE WHEN avg(100 * exp(17.625 * (d - 273.15) / (243.04 + (d - 273.15)) - 17.625 * (t - 273.15) / (243.04 + (t - 273.15)))) IS NULL THEN NULL ELSE greatest(0.0, least(100.0, avg(100 * exp(17.625 * (d - 273.15) / (243.04 + (d - 273.15)) - 17.625 * (t - 273.15) / (243.04 + (t - 273.15)))))) END AS climate_relative_humidity_pct,
       avg(sqrt(u * u + w * w)) AS climate_wind_speed_10m_ms,
       avg(p) AS climate_mean_sea_level_pressure_pa, avg(r) AS climate_solar_radiation_flux_w_m2
FROM v GROUP BY ix, iy, period_start
