-- Valid village features as custom regions.
WITH v AS (
    SELECT feature_no, source_file, properties, geometry.type AS gtype, geometry.coordinates AS coords,
           geometry IS NULL OR geometry.type IS NULL OR geometry.coordinates IS NULL AS missing
    FROM village_features
),
p AS (
    SELECT *, CASE WHEN NOT missing AND gtype IN ('Polygon', 'MultiPolygon')
                   THEN try(from_json(CASE WHEN gtype = 'Polygon' THEN '[' || coords || ']' ELSE coords END,
                                      '[[[["DOUBLE"]]]]')) END AS c
    FROM v
),
r AS (
    SELECT *, CASE
        WHEN missing THEN 'missing geometry'
        WHEN gtype NOT IN ('Polygon', 'MultiPolygon') THEN 'unsupported geometry type'
        WHEN c IS NULL OR list_min(flatten(flatten(list_transform(c, lambda q: list_transform(q, lambda g: list_transform(g, lambda x: len(x))))))) < 2
            THEN 'position with one ordinate'
        WHEN properties IS NULL OR coalesce(regexp_replace(properties['nama_kelurahan'], '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '') = '' THEN 'blank name'
    END AS reason
    FROM p
)
SELECT feature_no, 'Republik Sundara' AS country, regexp_replace(properties['nama_kelurahan'], '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS region_name,
       CASE WHEN coalesce(regexp_replace(properties['id_kelurahan'], '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '') = '' THEN regexp_replace(properties['nama_kelurahan'], '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') ELSE regexp_replace(properties['id_kelurahan'], '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') END AS region_id,
       CASE WHEN coalesce(regexp_replace(properties['id_kelurahan'], '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '') = '' THEN regexp_replace(properties['nama_kelurahan'], '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') ELSE regexp_replace(properties['id_kelurahan'], '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') END AS gaul_code,
       3 AS admin_level, regexp_replace(properties['nama_kecamatan'], '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS parent_name
FROM r WHERE reason IS NULL
