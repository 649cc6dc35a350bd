-- Site totals per property from the daily report, with conversion events.
, d AS (
    SELECT property_id, sum(sessions) AS sessions, sum(engaged_sessions) AS engaged_sessions, sum(total_users) AS total_users
    FROM w_web WHERE report = 'daily' AND date BETWEEN {since} AND {until} GROUP BY property_id
),
c AS (
    SELECT property_id, sum(event_count) AS conversions FROM w_web
    WHERE report = 'events' AND date BETWEEN {since} AND {until}
      AND event_name IN ('contact_us', 'generate_lead', 'book_consultation_page', 'blogs_to_consultation')
    GROUP BY property_id
)
SELECT property_id, sessions, engaged_sessions, total_users,
    CASE WHEN sessions <> 0 THEN CAST(engaged_sessions AS DOUBLE) / sessions END AS engagement_rate,
    CAST(coalesce(conversions, 0) AS BIGINT) AS conversions
FROM d LEFT JOIN c USING (property_id)
