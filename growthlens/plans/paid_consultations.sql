-- Card charges matched to the nearest paid consultation, summed per meeting (brute-force nearest match).
, ch AS (
    SELECT payment_id, contact_id, net, local_date FROM w_payments
    WHERE payment_provider = 'stripe' AND net > 0 AND contact_id IS NOT NULL
),
cand AS (
    SELECT contact_id, appointment_id, calendar_id, title, start_time, CAST(date_added + INTERVAL 10 HOUR AS DATE) AS bd,
        CAST(start_time + INTERVAL 10 HOUR AS DATE) AS meeting_date
    FROM w_appts WHERE is_valid AND contains(lower(coalesce(calendar_name, '')), 'paid') AND contact_id IS NOT NULL
),
m AS (
    SELECT ch.payment_id, ch.contact_id, ch.net, c.calendar_id, c.title, c.meeting_date
    FROM ch JOIN cand c USING (contact_id)
    QUALIFY row_number() OVER (PARTITION BY ch.payment_id ORDER BY abs(ch.local_date - c.bd), c.start_time, c.appointment_id) = 1
)
SELECT contact_id, calendar_id, meeting_date, sum(net) AS net, count(*) AS n_charges
FROM m
WHERE NOT coalesce(regexp_matches(title, '(?i)follow[ -]?up'), false) AND isodow(meeting_date) <= 5
  AND meeting_date BETWEEN {since} AND {until}
GROUP BY 1, 2, 3
