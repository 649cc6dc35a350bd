-- Typed web-analytics and search report rows.
SELECT property_id, report, date, row_key, sessions, engaged_sessions, active_users, page_views, event_count, clicks,
    impressions, position, bounce_rate
FROM w_web
