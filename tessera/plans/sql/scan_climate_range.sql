-- Current climate rows of March 2024 with two bands.
SELECT ix, iy, ts, temperature_2m, dewpoint_temperature_2m FROM (
    SELECT ix, iy, ts, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS temperature_2m, CASE WHEN isnan(dewpoint_temperature_2m) THEN NULL ELSE dewpoint_temperature_2m END AS dewpoint_temperature_2m, CASE WHEN isnan(u_component_of_wind_10m) THEN NULL ELSE u_component_of_wind_10m END AS u_component_of_wind_10m, CASE WHEN isnan(v_component_of_wind_10m) THEN NULL ELSE v_component_of_wind_10m END AS v_component_of_wind_10m, CASE WHEN isnan(mean_sea_level_pressure) THEN NULL ELSE mean_sea_level_pressure END AS mean_sea_level_pressure, CASE WHEN isnan(mean_surface_downward_short_wave_radiation_flux) THEN NULL ELSE mean_surface_downward_short_wave_radiation_flux END AS mean_surface_downward_short_wave_radiation_flux, ingest_ts
    FROM (SELECT *, row_number() OVER (PARTITION BY ix, iy, ts ORDER BY ingest_ts DESC) AS rn
          FROM era5_climate WHERE ts >= TIMESTAMP '2024-03-01' AND ts < TIMESTAMP '2024-04-01')
    WHERE rn = 1
)
