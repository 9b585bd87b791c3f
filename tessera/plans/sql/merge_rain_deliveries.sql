-- Latest delivery per cell and time.
SELECT ix, iy, ts, CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation, ingest_ts
    FROM (SELECT *, row_number() OVER (PARTITION BY ix, iy, ts ORDER BY ingest_ts DESC) AS rn
          FROM chirps_rain )
    WHERE rn = 1
