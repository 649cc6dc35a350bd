-- Bookings and shows per Monday week of the window with the prior window shifted on.
, ev AS (
    SELECT CAST(date_added + INTERVAL 10 HOUR AS DATE) AS d, 'booked' AS m FROM w_appts WHERE is_valid
    UNION ALL SELECT CAST(start_time + INTERVAL 10 HOUR AS DATE), 'showed' FROM w_appts WHERE canonical_outcome = 'show'
),
shifted AS (
    SELECT d, m FROM ev WHERE d BETWEEN {since} AND {until}
    UNION ALL SELECT d + CAST({until} - {since} + 1 AS INTEGER), 'prior_' || m FROM ev WHERE d BETWEEN {prior_since} AND {prior_until}
),
b AS (SELECT greatest(d - CAST(isodow(d) - 1 AS INTEGER), {since}) AS bucket_start, m FROM shifted),
spine AS (
    SELECT DISTINCT greatest(CAST(t.d AS DATE) - CAST(isodow(t.d) - 1 AS INTEGER), {since}) AS bucket_start
    FROM generate_series(CAST({since} AS TIMESTAMP), CAST({until} AS TIMESTAMP), INTERVAL 1 DAY) t(d)
)
SELECT s.bucket_start,
    count(b.m) FILTER (WHERE b.m = 'booked') AS booked, count(b.m) FILTER (WHERE b.m = 'showed') AS showed,
    count(b.m) FILTER (WHERE b.m = 'prior_booked') AS prior_booked, count(b.m) FILTER (WHERE b.m = 'prior_showed') AS prior_showed
FROM spine s LEFT JOIN b USING (bucket_start) GROUP BY s.bucket_start
