-- Per current hour: Celsius, humidity (unclamped), wind speed.
WITH cur AS (SELECT ix, iy, ts, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS temperature_2m, CASE WHEN isnan(dewpoint_temperature_2m) THEN NULL ELSE dewpoint_temperature_2m END AS dewpoint_temperature_2m, CASE WHEN isnan(u_component_of_wind_10m) THEN NULL ELSE u_component_of_wind_10m END AS u_component_of_wind_10m, CASE WHEN isnan(v_component_of_wind_10m) THEN NULL ELSE v_component_of_wind_10m END AS v_component_of_wind_10m, CASE WHEN isnan(mean_sea_level_pressure) THEN NULL ELSE mean_sea_level_pressure END AS mean_sea_level_pressure, CASE WHEN isnan(mean_surface_downward_short_wave_radiation_flux) THEN NULL ELSE mean_surface_downward_short_wave_radiation_flux END AS mean_surface_downward_short_wave_radiation_flux, ingest_ts
    FROM (SELECT *, row_number() OVER (PARTITION BY ix, iy, ts ORDER BY ingest_ts DESC) AS rn
          FROM era5_climate )
    WHERE rn = 1),
v AS (SELECT ix, iy, ts, temperature_2m AS t, dewpoint_temperature_2m AS d,
             u_component_of_wind_10m AS u, v_component_of_wind_10m AS w FROM cur)
SELECT ix, iy, ts, t - 273.15 AS temp_c, d - 273.15 AS dewpoint_c, 100 * exp(17.625 * (d - 273.15) / (243.04 + (d - 273.15)) - 17.625 * (t - 273.15) / (243.04 + (t - 273.15))) AS relative_humidity_pct,
       sqrt(u * u + w * w) AS wind_speed_ms
FROM v
