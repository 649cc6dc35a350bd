-- Daily sessions, engaged sessions, search clicks and conversion events aligned by date.
, s AS (
    SELECT date, sum(sessions) AS sessions, sum(sessions * (1 - coalesce(bounce_rate, 0.0))) AS engaged_sessions
    FROM w_web WHERE report = 'sessions' AND date BETWEEN {since} AND {until} GROUP BY date
),
g AS (
    SELECT date, sum(clicks) AS search_clicks, sum(impressions) AS search_impressions FROM w_web
    WHERE report = 'search' AND dimension_name = 'device' AND date BETWEEN {since} AND {until} GROUP BY date
),
c AS (
    SELECT date, sum(event_count) AS conversions FROM w_web
    WHERE report = 'events' AND date BETWEEN {since} AND {until}
      AND event_name IN ('contact_us', 'generate_lead', 'book_consultation_page', 'blogs_to_consultation')
    GROUP BY date
)
SELECT coalesce(s.date, g.date, c.date) AS date, CAST(coalesce(sessions, 0) AS BIGINT) AS sessions,
    CAST(coalesce(engaged_sessions, 0.0) AS DOUBLE) AS engaged_sessions, CAST(coalesce(search_clicks, 0) AS BIGINT) AS search_clicks,
    CAST(coalesce(search_impressions, 0) AS BIGINT) AS search_impressions, CAST(coalesce(conversions, 0) AS BIGINT) AS conversions
FROM s FULL JOIN g ON g.date = s.date FULL JOIN c ON c.date = coalesce(s.date, g.date)
