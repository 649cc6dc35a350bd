-- Reach, conversion, mean and median days per milestone transition.
, lc_contacts AS (
    SELECT contact_id, CAST(date_added + INTERVAL 10 HOUR AS DATE) AS created_date FROM w_contacts
    WHERE lower(trim(coalesce(contact_name, ''))) NOT IN ('insta user', 'insta ai')
),
lc_sub AS (SELECT contact_id, CAST(max(submitted_at) + INTERVAL 10 HOUR AS DATE) AS sub_date FROM w_subs_counted GROUP BY contact_id),
lc_book AS (
    SELECT contact_id, min(CAST(date_added + INTERVAL 10 HOUR AS DATE)) AS first_booking FROM w_appts
    WHERE is_valid AND contact_id IS NOT NULL AND CAST(date_added + INTERVAL 10 HOUR AS DATE) BETWEEN {since} AND {until}
    GROUP BY contact_id
),
lc AS (
    SELECT c.contact_id, c.created_date, s.sub_date, b.first_booking,
        coalesce(c.created_date BETWEEN {since} AND {until}, false) AS created_in,
        coalesce(s.sub_date BETWEEN {since} AND {until}, false) AS sub_in
    FROM lc_contacts c LEFT JOIN lc_sub s USING (contact_id) LEFT JOIN lc_book b USING (contact_id)
),
cohort AS (
    SELECT contact_id, CASE WHEN created_in THEN created_date WHEN sub_in AND created_date < {since} THEN sub_date ELSE first_booking END AS lead_date
    FROM lc WHERE created_in OR sub_in OR first_booking IS NOT NULL
),
ms AS (
    SELECT contact_id,
        min(CAST(date_added + INTERVAL 10 HOUR AS DATE)) FILTER (WHERE is_valid) AS first_booked,
        min(CAST(start_time + INTERVAL 10 HOUR AS DATE)) FILTER (WHERE canonical_outcome = 'show') AS first_showed
    FROM w_appts WHERE contact_id IS NOT NULL GROUP BY contact_id
),
mp AS (SELECT contact_id, min(local_date) AS first_paid FROM w_payments WHERE status = 'succeeded' AND net > 0 AND contact_id IS NOT NULL GROUP BY contact_id)
, j AS (
    SELECT contact_id, lead_date,
        CAST(first_booked - lead_date AS INTEGER) AS b, CAST(first_showed - lead_date AS INTEGER) AS s, CAST(first_paid - lead_date AS INTEGER) AS p
    FROM cohort LEFT JOIN ms USING (contact_id) LEFT JOIN mp USING (contact_id)
),
t AS (
    SELECT 'lead_to_booked' AS transition, count(*) AS from_count, count(b) AS to_count, avg(b) AS mean_days, median(b) AS median_days FROM j
    UNION ALL
    SELECT 'booked_to_showed', count(b), count(*) FILTER (WHERE b IS NOT NULL AND s IS NOT NULL),
        avg(s - b) FILTER (WHERE b IS NOT NULL AND s IS NOT NULL), median(s - b) FILTER (WHERE b IS NOT NULL AND s IS NOT NULL) FROM j
    UNION ALL
    SELECT 'showed_to_paid', count(s), count(*) FILTER (WHERE s IS NOT NULL AND p IS NOT NULL),
        avg(p - s) FILTER (WHERE s IS NOT NULL AND p IS NOT NULL), median(p - s) FILTER (WHERE s IS NOT NULL AND p IS NOT NULL) FROM j
)
SELECT transition, CAST(from_count AS BIGINT) AS from_count, CAST(to_count AS BIGINT) AS to_count,
    CASE WHEN from_count <> 0 THEN CAST(to_count AS DOUBLE) / from_count END AS conversion,
    CAST(mean_days AS DOUBLE) AS mean_days, CAST(median_days AS DOUBLE) AS median_days
FROM t
