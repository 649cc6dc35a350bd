-- Paid social beside paid search by month.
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
),
cohort AS (
SELECT contact_id,
    CASE WHEN created_in THEN created_date WHEN sub_in THEN sub_date ELSE first_booking END AS lead_date,
    created_in AS is_created, sub_in AND created_date < {since} AS is_revived, first_booking IS NOT NULL AS booked_in_range
FROM lc WHERE created_in OR sub_in OR first_booking IS NOT NULL
),
search AS (
SELECT customer_id, campaign_id, campaign_name, date, CAST(coalesce(cost_micros, 0) AS DECIMAL(25,0)) / 1000000 AS spend,
    coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks, coalesce(conversions, 0) AS conversions, coalesce(conversions_value, 0) AS conversions_value
FROM (SELECT * REPLACE (CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date) FROM search_ads)
WHERE date IS NOT NULL AND customer_id IS NOT NULL AND campaign_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id, campaign_id, date ORDER BY landed_at DESC, cost_micros DESC NULLS LAST,
    campaign_name DESC NULLS LAST, status DESC NULLS LAST, impressions DESC NULLS LAST, clicks DESC NULLS LAST,
    conversions DESC NULLS LAST, conversions_value DESC NULLS LAST) = 1
),
ad_rows AS (
    SELECT 'Paid Social' AS platform, date, CAST(spend AS DECIMAL(25,6)) AS spend, impressions, clicks FROM w_ads
    UNION ALL SELECT 'Paid Search', date, CAST(spend AS DECIMAL(25,6)), impressions, clicks FROM search
),
spent AS (
    SELECT platform, CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(spend) AS DOUBLE) AS spend, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks
    FROM ad_rows WHERE date BETWEEN {since} AND {until} GROUP BY ALL
),
named AS (SELECT contact_id, event_source FROM w_subs_counted QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY submitted_at DESC NULLS LAST, submission_id DESC) = 1),
brought AS (
    SELECT event_source AS platform, CAST(date_trunc('month', lead_date) AS DATE) AS month, count(*) AS leads, count(*) FILTER (WHERE booked_in_range) AS bookings
    FROM cohort JOIN named USING (contact_id) WHERE event_source IN ('Paid Social', 'Paid Search') GROUP BY ALL
)
SELECT platform, month, coalesce(spend, 0) AS spend, coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
    coalesce(leads, 0) AS leads, coalesce(bookings, 0) AS bookings, spend / nullif(leads, 0) AS cost_per_lead, spend / nullif(bookings, 0) AS cost_per_booking
FROM (SELECT platform, month, coalesce(spend, 0) AS spend, impressions, clicks, leads, bookings FROM spent FULL JOIN brought USING (platform, month))
