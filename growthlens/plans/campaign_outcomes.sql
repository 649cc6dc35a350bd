-- Paid-social contacts of the window by stored campaign.
, cohort AS (
    SELECT contact_id, attribution_campaign AS campaign FROM w_contacts
    WHERE CAST(date_added + INTERVAL 10 HOUR AS DATE) BETWEEN {since} AND {until}
      AND length(attribution_campaign) > 0 AND canonical_source = 'meta_paid'
),
ap AS (
    SELECT contact_id, count(*) FILTER (WHERE is_valid) AS valid_appts, bool_or(canonical_outcome = 'show') AS any_show,
        bool_or(canonical_outcome = 'noshow') AS any_noshow
    FROM w_appts WHERE contact_id IS NOT NULL GROUP BY contact_id
),
pay AS (SELECT contact_id, sum(net) AS net FROM w_payments WHERE contact_id IS NOT NULL GROUP BY contact_id)
SELECT campaign, count(*) AS leads,
    count(*) FILTER (WHERE coalesce(valid_appts, 0) > 0) AS booked,
    count(*) FILTER (WHERE coalesce(any_show, false)) AS showed,
    count(*) FILTER (WHERE coalesce(any_noshow, false)) AS no_show,
    CAST(coalesce(sum(valid_appts), 0) AS BIGINT) AS appointments,
    count(*) FILTER (WHERE coalesce(net, 0) > 0) AS payers,
    coalesce(sum(net) FILTER (WHERE coalesce(net, 0) > 0), 0.0) AS amount
FROM cohort LEFT JOIN ap USING (contact_id) LEFT JOIN pay USING (contact_id)
GROUP BY campaign
