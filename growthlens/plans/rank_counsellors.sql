-- Counsellor ranking with a 90-day show-rate benchmark.
, cal AS (SELECT calendar_id, counsellor_user_id FROM w_calendars WHERE counsellor_user_id IS NOT NULL),
wk AS (SELECT count(*) AS n FROM generate_series(CAST({since} AS TIMESTAMP), CAST({until} AS TIMESTAMP), INTERVAL 1 DAY) t(d) WHERE isodow(d) <= 5),
a AS (
    SELECT a.*, cal.counsellor_user_id FROM w_appts a JOIN cal USING (calendar_id)
    WHERE a.is_valid AND CAST(a.start_time AS DATE) BETWEEN {since} AND {until} AND isodow(CAST(a.start_time AS DATE)) <= 5
),
cv AS (SELECT DISTINCT contact_id FROM w_conversion_events WHERE conversion_date BETWEEN {since} AND {until}),
sc AS (
    SELECT counsellor_user_id, count(*) AS showed_contacts, count(*) FILTER (WHERE contact_id IN (SELECT contact_id FROM cv)) AS converted_contacts
    FROM (SELECT DISTINCT counsellor_user_id, contact_id FROM a WHERE canonical_outcome = 'show' AND contact_id IS NOT NULL)
    GROUP BY counsellor_user_id
),
per AS (
    SELECT c.counsellor_user_id, CAST(13 * (SELECT n FROM wk) AS BIGINT) AS slots,
        count(a.appointment_id) AS booked,
        count(a.appointment_id) FILTER (WHERE contains(lower(coalesce(a.calendar_name, '')), 'online')) AS online,
        count(a.appointment_id) FILTER (WHERE NOT contains(lower(coalesce(a.calendar_name, '')), 'online')) AS onsite,
        count(a.appointment_id) FILTER (WHERE a.canonical_outcome = 'show') AS showed,
        count(a.appointment_id) FILTER (WHERE a.canonical_outcome = 'noshow') AS noshow
    FROM (SELECT DISTINCT counsellor_user_id FROM cal) c LEFT JOIN a USING (counsellor_user_id)
    GROUP BY c.counsellor_user_id
),
both_rows AS (
    SELECT p.counsellor_user_id, slots, booked, online, onsite, showed, noshow,
        coalesce(showed_contacts, 0) AS showed_contacts, coalesce(converted_contacts, 0) AS converted_contacts
    FROM per p LEFT JOIN sc USING (counsellor_user_id)
    UNION ALL
    SELECT 'ALL', sum(slots), sum(booked), sum(online), sum(onsite), sum(showed), sum(noshow), sum(coalesce(showed_contacts, 0)), sum(coalesce(converted_contacts, 0))
    FROM per p LEFT JOIN sc USING (counsellor_user_id)
),
util AS (
    SELECT counsellor_user_id, CAST(slots AS BIGINT) AS slots, CAST(booked AS BIGINT) AS booked, CAST(online AS BIGINT) AS online,
        CAST(onsite AS BIGINT) AS onsite, CAST(showed AS BIGINT) AS showed, CAST(noshow AS BIGINT) AS noshow,
        CASE WHEN slots <> 0 THEN CAST(booked AS DOUBLE) / slots END AS fill_rate,
        CASE WHEN showed + noshow <> 0 THEN CAST(showed AS DOUBLE) / (showed + noshow) END AS show_rate,
        CASE WHEN showed_contacts <> 0 THEN CAST(converted_contacts AS DOUBLE) / showed_contacts END AS conversion_rate,
        CAST(greatest(slots - booked, 0) AS BIGINT) AS free_slots
    FROM both_rows
)
, recent AS (SELECT * FROM w_appts WHERE is_valid AND start_time >= {as_of} - INTERVAL 90 DAY AND start_time < {as_of}),
busy AS (SELECT calendar_id FROM recent GROUP BY calendar_id HAVING count(*) >= 3),
pooled AS (
    SELECT cal.counsellor_user_id,
        CASE WHEN count(*) FILTER (WHERE canonical_outcome IN ('show', 'noshow')) <> 0
             THEN CAST(count(*) FILTER (WHERE canonical_outcome = 'show') AS DOUBLE) / count(*) FILTER (WHERE canonical_outcome IN ('show', 'noshow')) END AS r
    FROM recent JOIN busy USING (calendar_id) JOIN cal USING (calendar_id) GROUP BY cal.counsellor_user_id
),
ranked AS (
    SELECT counsellor_user_id, show_rate, fill_rate, 0.6 * coalesce(show_rate, 0) + 0.4 * coalesce(fill_rate, 0) AS score, booked
    FROM util WHERE counsellor_user_id <> 'ALL'
),
r2 AS (SELECT *, CAST(row_number() OVER (ORDER BY score DESC, booked DESC, counsellor_user_id) AS INTEGER) AS rank FROM ranked)
SELECT counsellor_user_id, show_rate, fill_rate, score, rank,
    row_number() OVER (ORDER BY show_rate DESC NULLS LAST, rank) = 1 AS is_best,
    (SELECT quantile_cont(r, 0.75) FROM pooled) AS benchmark
FROM r2
