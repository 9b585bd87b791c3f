-- Features a subdistrict filter selects, per file and value; NULL means no filter.
SELECT source_file, regexp_replace(coalesce(properties['nama_kecamatan'], ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS filter_value, count(*) AS match_count
FROM village_features
WHERE regexp_replace(coalesce(properties['nama_kecamatan'], ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') <> ''
GROUP BY ALL
UNION ALL
SELECT source_file, NULL, count(*) FROM village_features GROUP BY source_file
