-- Mean cloud-free NDVI per cell and month.
SELECT ix, iy, greatest(CAST(date_trunc('month', CAST(ts AS DATE)) AS DATE), DATE '2023-01-01') AS period_start, avg(CASE WHEN ((state_1km & 3) IN (0, 3) AND ((state_1km >> 2) & 1) = 0 AND ((state_1km >> 8) & 3) <= 1 AND ((state_1km >> 10) & 1) = 0 AND ((state_1km >> 13) & 1) = 0) AND sur_refl_b01 <> -28672 AND sur_refl_b02 <> -28672 AND ((sur_refl_b02 * CAST(0.0001 AS DOUBLE)) + (sur_refl_b01 * CAST(0.0001 AS DOUBLE))) <> 0
            THEN greatest(-1.0, least(1.0, ((sur_refl_b02 * CAST(0.0001 AS DOUBLE)) - (sur_refl_b01 * CAST(0.0001 AS DOUBLE))) / ((sur_refl_b02 * CAST(0.0001 AS DOUBLE)) + (sur_refl_b01 * CAST(0.0001 AS DOUBLE))))) END) AS ndvi_mean
FROM (SELECT DISTINCT ON (ix, iy, ts) * FROM modis_reflectance WHERE ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2025-01-01')
GROUP BY ALL
