-- Mean NO2, CO and aerosol index per cell and month.
WITH u AS (
    SELECT ix, iy, ts, CASE WHEN isnan(tropospheric_NO2_column_number_density) THEN NULL ELSE tropospheric_NO2_column_number_density END AS no2, NULL AS co, NULL AS aer
        FROM (SELECT DISTINCT ON (ix, iy, ts) * FROM s5p_no2 WHERE ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2025-01-01')
    UNION ALL
    SELECT ix, iy, ts, NULL AS no2, CASE WHEN isnan(CO_column_number_density) THEN NULL ELSE CO_column_number_density END AS co, NULL AS aer
        FROM (SELECT DISTINCT ON (ix, iy, ts) * FROM s5p_co WHERE ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2025-01-01')
    UNION ALL
    SELECT ix, iy, ts, NULL AS no2, NULL AS co, CASE WHEN isnan(absorbing_aerosol_index) THEN NULL ELSE absorbing_aerosol_index END AS aer
        FROM (SELECT DISTINCT ON (ix, iy, ts) * FROM s5p_aerosol WHERE ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2025-01-01')
)
SELECT ix, iy, greatest(CAST(date_trunc('month', CAST(ts AS DATE)) AS DATE), DATE '2023-01-01') AS period_start, avg(CAST(no2 AS DOUBLE)) AS pollution_no2_tropo_mol_m2,
       avg(CAST(co AS DOUBLE)) AS pollution_co_mol_m2, avg(CAST(aer AS DOUBLE)) AS pollution_aerosol_index
FROM u GROUP BY ALL
