-- Daily, weekly and monthly periods over the days of the rainfall table.
WITH span AS (SELECT min(CAST(ts AS DATE)) AS s, max(CAST(ts AS DATE)) AS e FROM chirps_rain),
p AS (
    SELECT 'daily' AS frequency, CAST(t AS DATE) AS period_start, CAST(t AS DATE) AS period_end
    FROM span, generate_series(s, e, INTERVAL 1 DAY) g(t)
    UNION ALL
    SELECT 'weekly', CAST(t AS DATE), least(CAST(t AS DATE) + 6, e)
    FROM span, generate_series(s, e, INTERVAL 7 DAY) g(t)
    UNION ALL
    SELECT 'monthly', greatest(CAST(t AS DATE), s), least(CAST(last_day(t) AS DATE), e)
    FROM span, generate_series(date_trunc('month', s), date_trunc('month', e), INTERVAL 1 MONTH) g(t)
)
SELECT frequency, period_start, period_end,
       strftime(period_start, '%Y-%m-%d') || '__' || strftime(period_end, '%Y-%m-%d') AS period_label
FROM p
