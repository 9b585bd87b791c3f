-- Case rows whose onset date is present but is not a valid yyyy-mm-dd calendar date.
SELECT report_id, facility_id, date, district AS region_name, 'malformed date' AS reason
FROM (SELECT DISTINCT report_id, facility_id, date, dengue_cases, district FROM dengue_reports)
WHERE date IS NOT NULL
  AND NOT coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, false)
