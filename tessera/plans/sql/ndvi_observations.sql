-- Cloud-mask verdict and NDVI per reflectance observation.
SELECT ix, iy, ts, ((state_1km & 3) IN (0, 3) AND ((state_1km >> 2) & 1) = 0 AND ((state_1km >> 8) & 3) <= 1 AND ((state_1km >> 10) & 1) = 0 AND ((state_1km >> 13) & 1) = 0) AS clear, CASE WHEN ((state_1km & 3) IN (0, 3) AND ((state_1km >> 2) & 1) = 0 AND ((state_1km >> 8) & 3) <= 1 AND ((state_1km >> 10) & 1) = 0 AND ((state_1km >> 13) & 1) = 0) AND sur_refl_b01 <> -28672 AND sur_refl_b02 <> -28672 AND ((sur_refl_b02 * CAST(0.0001 AS DOUBLE)) + (sur_refl_b01 * CAST(0.0001 AS DOUBLE))) <> 0
            THEN greatest(-1.0, least(1.0, ((sur_refl_b02 * CAST(0.0001 AS DOUBLE)) - (sur_refl_b01 * CAST(0.0001 AS DOUBLE))) / ((sur_refl_b02 * CAST(0.0001 AS DOUBLE)) + (sur_refl_b01 * CAST(0.0001 AS DOUBLE))))) END AS ndvi
FROM (SELECT DISTINCT ON (ix, iy, ts) * FROM modis_reflectance)
