-- Report counts per district spelling and its join key.
SELECT lower(trim(regexp_replace(district, '[\s\x0B\x{85}\p{Z}]+', ' ', 'g'))) AS region_name_key, district, count(*) AS report_count
FROM (SELECT DISTINCT * FROM dengue_reports)
GROUP BY ALL
