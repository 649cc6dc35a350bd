-- Kill, Optimize, Scale or Keep per campaign key of the window.
, sp AS (
    SELECT nullif(regexp_replace(replace(replace(replace(replace(replace(replace(lower(campaign_name),
            '%7c', '|'), '%2f', '/'), '%2b', '+'), '%20', ' '), '%26', '&'), '+', ' '), '[^a-z0-9]', '', 'g'), '') AS campaign_key,
        spend
    FROM w_ads WHERE date BETWEEN {since} AND {until}
),
spend AS (SELECT campaign_key, CAST(sum(spend) AS DOUBLE) AS spend FROM sp WHERE campaign_key IS NOT NULL GROUP BY 1),
ld AS (
    SELECT contact_id, nullif(regexp_replace(replace(replace(replace(replace(replace(replace(lower(attribution_campaign),
            '%7c', '|'), '%2f', '/'), '%2b', '+'), '%20', ' '), '%26', '&'), '+', ' '), '[^a-z0-9]', '', 'g'), '') AS campaign_key
    FROM w_contacts WHERE CAST(date_added + INTERVAL 10 HOUR AS DATE) BETWEEN {since} AND {until}
),
bk AS (SELECT DISTINCT contact_id FROM w_appts WHERE is_valid AND contact_id IS NOT NULL),
leads AS (
    SELECT campaign_key, count(*) AS leads, count(*) FILTER (WHERE contact_id IN (SELECT contact_id FROM bk)) AS bookings
    FROM ld WHERE campaign_key IS NOT NULL GROUP BY 1
),
j AS (
    SELECT coalesce(s.campaign_key, l.campaign_key) AS campaign_key, coalesce(spend, 0.0) AS spend,
        CAST(coalesce(leads, 0) AS BIGINT) AS leads, CAST(coalesce(bookings, 0) AS BIGINT) AS bookings
    FROM spend s FULL JOIN leads l ON l.campaign_key = s.campaign_key
),
r AS (
    SELECT *, CASE WHEN leads <> 0 THEN spend / leads END AS cpl, CASE WHEN bookings <> 0 THEN spend / bookings END AS cost_per_booking,
        CASE WHEN leads <> 0 THEN CAST(bookings AS DOUBLE) / leads END AS booking_rate
    FROM j
)
SELECT campaign_key, spend, leads, bookings, cpl, cost_per_booking, booking_rate,
    CASE WHEN spend >= 50 AND bookings = 0 THEN 'Kill'
         WHEN coalesce(cost_per_booking > 200, false) OR coalesce(booking_rate < 0.20, false) THEN 'Optimize'
         WHEN coalesce(cpl < 15, false) THEN 'Scale' ELSE 'Keep' END AS action
FROM r
