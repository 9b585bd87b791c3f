-- Distinct trimmed subdistrict values per file.
SELECT DISTINCT source_file, regexp_replace(properties['nama_kecamatan'], '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS value
FROM village_features
WHERE regexp_replace(properties['nama_kecamatan'], '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') IS NOT NULL AND regexp_replace(properties['nama_kecamatan'], '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') <> ''
ORDER BY source_file, value COLLATE "C"
