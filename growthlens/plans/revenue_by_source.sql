-- Net revenue of the window by the payer's latest lead source, with share.
, ls_sub AS (
    SELECT * FROM w_subs WHERE contact_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY submitted_at DESC NULLS LAST, submission_id DESC) = 1
),
ls_appt AS (
    SELECT contact_id, calendar_name FROM w_appts WHERE contact_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY date_added DESC NULLS LAST, appointment_id DESC) = 1
),
lsrc AS (
    SELECT c.contact_id,
        coalesce(CASE WHEN length(s.campaign) > 0 AND length(s.utm_content) > 0 THEN s.campaign || ' -- ' || s.utm_content END,
            nullif(s.campaign, ''), nullif(s.display_name, ''), nullif(s.session_source, ''), nullif(s.event_source, ''),
            nullif(a.calendar_name, ''), nullif(c.latest_attribution_source, '')) AS latest_source
    FROM w_contacts c LEFT JOIN ls_sub s USING (contact_id) LEFT JOIN ls_appt a USING (contact_id)
),
p AS (
    SELECT contact_id, CAST(amount AS DECIMAL(12,2)) - CAST(amount_refunded AS DECIMAL(12,2)) AS net_dec FROM w_payments
    WHERE status = 'succeeded' AND contact_id IS NOT NULL AND CAST(created_at AS DATE) BETWEEN {since} AND {until}
),
by_src AS (
    SELECT coalesce(l.latest_source, 'Unknown') AS source, CAST(sum(net_dec) AS DECIMAL(14,2)) AS net, count(DISTINCT p.contact_id) AS payers
    FROM p LEFT JOIN lsrc l USING (contact_id) GROUP BY 1
)
SELECT source, net, payers,
    CASE WHEN sum(net) OVER () <> 0 THEN CAST(net AS DOUBLE) / CAST(sum(net) OVER () AS DOUBLE) END AS share
FROM by_src
