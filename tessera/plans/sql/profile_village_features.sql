-- Per file: feature count and property names of its first 50 features.
WITH counts AS (SELECT source_file, count(*) AS feature_count FROM village_features GROUP BY source_file),
firsts AS (
    SELECT source_file, properties FROM (
        SELECT source_file, properties, row_number() OVER (PARTITION BY source_file ORDER BY feature_no) AS rn
        FROM village_features) WHERE rn <= 50 AND properties IS NOT NULL
),
keys AS (
    SELECT source_file, list_sort(list_distinct(flatten(list(map_keys(properties))))) AS property_keys
    FROM firsts GROUP BY source_file
)
SELECT c.source_file, c.feature_count, coalesce(k.property_keys, CAST([] AS VARCHAR[])) AS property_keys
FROM counts c LEFT JOIN keys k USING (source_file)
