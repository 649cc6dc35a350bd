-- Contacts that count as leads in the window.
, lc_contacts AS (
    SELECT contact_id, CAST(date_added + INTERVAL 10 HOUR AS DATE) AS created_date FROM w_contacts
    WHERE coalesce(contact_name, '') NOT IN ('insta user', 'insta ai')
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
)
SELECT contact_id,
    CASE WHEN created_in THEN created_date WHEN sub_in THEN sub_date ELSE first_booking END AS lead_date,
    created_in AS is_created, sub_in AND created_date < {since} AS is_revived, first_booking IS NOT NULL AS booked_in_range
FROM lc WHERE created_in OR sub_in OR first_booking IS NOT NULL
