-- Per region: targets from the better of current and prior windows, attainment and pace.
, reg AS (
    SELECT contact_id,
        CASE WHEN city IS NULL OR lower(trim(city)) = '' THEN 'Unidentified' WHEN mel AND NOT syd THEN 'Melbourne'
             WHEN syd AND NOT mel THEN 'Sydney' ELSE 'Others' END AS region
    FROM (SELECT contact_id, city,
            coalesce(contains(lower(trim(city)), 'melb') OR contains(lower(trim(city)), 'victoria') OR lower(trim(city)) = 'vic', false) AS mel,
            coalesce(contains(lower(trim(city)), 'sydney') OR contains(lower(trim(city)), 'wales') OR lower(trim(city)) = 'nsw', false) AS syd
          FROM w_contacts)
),
ev AS (
    SELECT contact_id, CAST(date_added + INTERVAL 10 HOUR AS DATE) AS d, 'leads' AS m FROM w_contacts
    UNION ALL SELECT contact_id, CAST(date_added + INTERVAL 10 HOUR AS DATE), 'bookings' FROM w_appts WHERE is_valid AND contact_id IS NOT NULL
    UNION ALL SELECT contact_id, CAST(date_added + INTERVAL 10 HOUR AS DATE), 'shows' FROM w_appts
        WHERE is_valid AND contact_id IS NOT NULL AND canonical_outcome = 'show'
),
t AS (
    SELECT r.region, e.m,
        CASE WHEN e.d BETWEEN {since} AND {until} THEN 'current' WHEN e.d BETWEEN {prior_since} AND {prior_until} THEN 'prior' END AS tag
    FROM ev e JOIN reg r USING (contact_id)
),
c AS (
    SELECT region, m, count(*) FILTER (WHERE tag = 'current') AS cur, count(*) FILTER (WHERE tag = 'prior') AS pri
    FROM t WHERE tag IS NOT NULL GROUP BY region, m
),
grid AS (
    SELECT r.region, ms.m, coalesce(c.cur, 0) AS cur, coalesce(c.pri, 0) AS pri
    FROM (SELECT DISTINCT region FROM c) r CROSS JOIN (VALUES ('leads'), ('bookings'), ('shows')) ms(m)
    LEFT JOIN c ON c.region = r.region AND c.m = ms.m
),
rate AS (
    SELECT region,
        CASE WHEN max(cur) FILTER (WHERE m = 'leads') <> 0 THEN CAST(max(cur) FILTER (WHERE m = 'bookings') AS DOUBLE) / max(cur) FILTER (WHERE m = 'leads') END AS cur_rate,
        CASE WHEN max(pri) FILTER (WHERE m = 'leads') <> 0 THEN CAST(max(pri) FILTER (WHERE m = 'bookings') AS DOUBLE) / max(pri) FILTER (WHERE m = 'leads') END AS pri_rate,
        round_even(1.16 * greatest(max(cur) FILTER (WHERE m = 'bookings'), max(pri) FILTER (WHERE m = 'bookings'), 1), 0) AS bookings_target
    FROM grid GROUP BY region
),
o AS (
    SELECT g.region, g.m AS measure, CAST(g.cur AS BIGINT) AS current,
        CAST(round_even(1.16 * greatest(g.cur, g.pri, 1), 0) AS BIGINT) AS target,
        greatest(coalesce(r.cur_rate, 0.0), coalesce(r.pri_rate, 0.0), 0.20) AS booking_rate_target,
        CASE WHEN r.cur_rate > 0 THEN CAST(ceil(r.bookings_target / r.cur_rate) AS BIGINT) END AS leads_needed
    FROM grid g JOIN rate r USING (region)
)
SELECT region, measure, current, target,
    CASE WHEN target <> 0 THEN CAST(current AS DOUBLE) / target END AS attainment,
    CASE WHEN target <> 0 THEN CAST(current AS DOUBLE) / target < 0.6 END AS behind,
    booking_rate_target, leads_needed
FROM o
