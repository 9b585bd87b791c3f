-- Distinct observations per dataset and month, every month listed.
WITH obs AS (
    SELECT DISTINCT 'era5_climate' AS dataset, ix, iy, ts FROM era5_climate WHERE ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2025-01-01'
    UNION ALL
    SELECT DISTINCT 'era5_wave' AS dataset, ix, iy, ts FROM era5_wave WHERE ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2025-01-01'
    UNION ALL
    SELECT DISTINCT 'chirps_rain' AS dataset, ix, iy, ts FROM chirps_rain WHERE ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2025-01-01'
    UNION ALL
    SELECT DISTINCT 'modis_reflectance' AS dataset, ix, iy, ts FROM modis_reflectance WHERE ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2025-01-01'
    UNION ALL
    SELECT DISTINCT 'modis_evi' AS dataset, ix, iy, ts FROM modis_evi WHERE ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2025-01-01'
    UNION ALL
    SELECT DISTINCT 's5p_no2' AS dataset, ix, iy, ts FROM s5p_no2 WHERE ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2025-01-01'
    UNION ALL
    SELECT DISTINCT 's5p_co' AS dataset, ix, iy, ts FROM s5p_co WHERE ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2025-01-01'
    UNION ALL
    SELECT DISTINCT 's5p_aerosol' AS dataset, ix, iy, ts FROM s5p_aerosol WHERE ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2025-01-01'
),
counted AS (SELECT dataset, greatest(CAST(date_trunc('month', CAST(ts AS DATE)) AS DATE), DATE '2023-01-01') AS period_start, count(*) AS n FROM obs GROUP BY ALL),
months AS (SELECT CAST(t AS DATE) AS period_start FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) s(t)),
datasets AS (SELECT * FROM (VALUES ('era5_climate'), ('era5_wave'), ('chirps_rain'), ('modis_reflectance'), ('modis_evi'), ('s5p_no2'), ('s5p_co'), ('s5p_aerosol')) v(dataset))
SELECT d.dataset, m.period_start, coalesce(c.n, 0) AS observation_count, coalesce(c.n, 0) > 0 AS has_data
FROM datasets d CROSS JOIN months m
LEFT JOIN counted c ON c.dataset = d.dataset AND c.period_start = m.period_start
