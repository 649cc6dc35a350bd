-- Earlier-window leads that later activity moved out of the earlier cohort (earlier = prior window).
, t_contacts AS (
    SELECT * FROM crm_contacts WHERE contact_id IS NOT NULL AND CAST(date_added + INTERVAL 10 HOUR AS DATE) <= {prior_until}
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY landed_at DESC NULLS LAST, date_updated DESC NULLS LAST,
        contact_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, date_added DESC NULLS LAST,
        source DESC NULLS LAST, assigned_to DESC NULLS LAST, country DESC NULLS LAST, city DESC NULLS LAST,
        tags DESC NULLS LAST, custom_fields DESC NULLS LAST, attributions DESC NULLS LAST) = 1
),
t_subs AS (SELECT * FROM w_subs_counted WHERE CAST(submitted_at + INTERVAL 10 HOUR AS DATE) <= {prior_until}),
t_appts AS (
    SELECT appointment_id, contact_id, date_added, (appointment_status IS NULL OR lower(appointment_status) <> 'invalid') AS is_valid
    FROM crm_appointments WHERE appointment_id IS NOT NULL AND CAST(date_added + INTERVAL 10 HOUR AS DATE) <= {prior_until}
    QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY landed_at DESC NULLS LAST,
        contact_id DESC NULLS LAST, calendar_id DESC NULLS LAST, appointment_status DESC NULLS LAST,
        start_time DESC NULLS LAST, end_time DESC NULLS LAST, date_added DESC NULLS LAST, title DESC NULLS LAST,
        payment_details DESC NULLS LAST, payment DESC NULLS LAST, meta_payment DESC NULLS LAST) = 1
),
then_cohort AS (
    SELECT c.contact_id FROM t_contacts c
    LEFT JOIN (SELECT contact_id, CAST(max(submitted_at) + INTERVAL 10 HOUR AS DATE) AS sub_date FROM t_subs GROUP BY contact_id) s USING (contact_id)
    WHERE lower(trim(coalesce(c.contact_name, ''))) NOT IN ('insta user', 'insta ai')
      AND (CAST(c.date_added + INTERVAL 10 HOUR AS DATE) BETWEEN {prior_since} AND {prior_until}
        OR s.sub_date BETWEEN {prior_since} AND {prior_until}
        OR c.contact_id IN (SELECT contact_id FROM t_appts WHERE is_valid AND contact_id IS NOT NULL
                            AND CAST(date_added + INTERVAL 10 HOUR AS DATE) BETWEEN {prior_since} AND {prior_until}))
),
now_cohort AS (
    SELECT c.contact_id FROM w_contacts c
    LEFT JOIN (SELECT contact_id, CAST(max(submitted_at) + INTERVAL 10 HOUR AS DATE) AS sub_date FROM w_subs_counted GROUP BY contact_id) s USING (contact_id)
    WHERE lower(trim(coalesce(c.contact_name, ''))) NOT IN ('insta user', 'insta ai')
      AND (CAST(c.date_added + INTERVAL 10 HOUR AS DATE) BETWEEN {prior_since} AND {prior_until}
        OR s.sub_date BETWEEN {prior_since} AND {prior_until}
        OR c.contact_id IN (SELECT contact_id FROM w_appts WHERE is_valid AND contact_id IS NOT NULL
                            AND CAST(date_added + INTERVAL 10 HOUR AS DATE) BETWEEN {prior_since} AND {prior_until}))
),
later AS (
    SELECT contact_id, 'booking' AS kind FROM w_appts
    WHERE is_valid AND contact_id IS NOT NULL AND CAST(date_added + INTERVAL 10 HOUR AS DATE) BETWEEN {since} AND {until}
    UNION ALL
    SELECT contact_id, kind FROM w_subs WHERE contact_id IS NOT NULL AND CAST(submitted_at + INTERVAL 10 HOUR AS DATE) BETWEEN {since} AND {until}
),
kinds AS (SELECT contact_id, list_sort(list_distinct(list(kind))) AS later_kinds, bool_or(kind = 'booking') AS booked_later FROM later GROUP BY contact_id),
straddle AS (
    SELECT DISTINCT contact_id FROM w_appts
    WHERE CAST(date_added + INTERVAL 10 HOUR AS DATE) BETWEEN {prior_since} AND {prior_until}
      AND CAST(start_time + INTERVAL 10 HOUR AS DATE) BETWEEN {since} AND {until}
)
SELECT t.contact_id, t.contact_id NOT IN (SELECT contact_id FROM now_cohort) AS moved,
    coalesce(k.booked_later, false) AS booked_later, t.contact_id IN (SELECT contact_id FROM straddle WHERE contact_id IS NOT NULL) AS straddles,
    coalesce(k.later_kinds, CAST([] AS VARCHAR[])) AS later_kinds
FROM then_cohort t LEFT JOIN kinds k USING (contact_id)
