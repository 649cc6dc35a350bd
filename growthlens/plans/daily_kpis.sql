-- Daily KPI rows of the window, zero-filled.
, w_dk_spine AS (SELECT CAST(d AS DATE) AS date FROM generate_series(CAST({since} AS TIMESTAMP), CAST({until} AS TIMESTAMP), INTERVAL 1 DAY) t(d)),
w_dk_leads AS (SELECT CAST(date_added AS DATE) AS date, count(*) AS total_leads, count(*) FILTER (WHERE canonical_source = 'meta_paid') AS paid_leads FROM w_contacts GROUP BY 1),
w_dk_appts AS (SELECT CAST(start_time AS DATE) AS date, count(*) AS bookings, count(*) FILTER (WHERE canonical_outcome = 'show') AS shows,
    count(*) FILTER (WHERE canonical_outcome = 'noshow') AS no_shows FROM w_appts GROUP BY 1),
w_dk_stage AS (SELECT CAST(updated_at AS DATE) AS date, count(*) FILTER (WHERE funnel_step = 'initial_requested') AS initials_requested,
    count(*) FILTER (WHERE funnel_step = 'paid') AS paid_count, count(*) FILTER (WHERE funnel_step = 'coe_voe') AS coe_voe FROM w_opps_named GROUP BY 1),
w_dk_created AS (SELECT CAST(created_at AS DATE) AS date, count(*) AS new_opportunities, count(*) FILTER (WHERE status = 'won') AS won_opportunities,
    sum(monetary_value) AS pipeline_value_added, sum(CASE WHEN status = 'won' THEN monetary_value ELSE 0.0 END) AS won_value FROM w_opps_named GROUP BY 1),
w_dk_spend AS (SELECT date, CAST(sum(spend) AS DECIMAL(14,2)) AS meta_spend FROM w_ads GROUP BY 1),
w_dk_sess AS (SELECT date, sum(sessions) AS ga4_sessions, sum(active_users) AS ga4_active_users FROM w_web WHERE report = 'sessions' GROUP BY 1),
w_dk_search AS (SELECT date, sum(clicks) AS gsc_clicks, sum(impressions) AS gsc_impressions FROM w_web WHERE report = 'search' AND dimension_name = 'device' GROUP BY 1),
w_dk AS (
    SELECT s.date,
        CAST(coalesce(total_leads, 0) AS BIGINT) AS total_leads, CAST(coalesce(paid_leads, 0) AS BIGINT) AS paid_leads,
        CAST(coalesce(total_leads, 0) - coalesce(paid_leads, 0) AS BIGINT) AS organic_leads,
        CAST(coalesce(bookings, 0) AS BIGINT) AS bookings, CAST(coalesce(shows, 0) AS BIGINT) AS shows, CAST(coalesce(no_shows, 0) AS BIGINT) AS no_shows,
        CAST(coalesce(initials_requested, 0) AS BIGINT) AS initials_requested, CAST(coalesce(paid_count, 0) AS BIGINT) AS paid_count,
        CAST(coalesce(coe_voe, 0) AS BIGINT) AS coe_voe, CAST(coalesce(new_opportunities, 0) AS BIGINT) AS new_opportunities,
        CAST(coalesce(won_opportunities, 0) AS BIGINT) AS won_opportunities,
        CAST(coalesce(pipeline_value_added, 0) AS DOUBLE) AS pipeline_value_added, CAST(coalesce(won_value, 0) AS DOUBLE) AS won_value,
        coalesce(meta_spend, CAST(0 AS DECIMAL(14,2))) AS meta_spend,
        CAST(coalesce(ga4_sessions, 0) AS BIGINT) AS ga4_sessions, CAST(coalesce(ga4_active_users, 0) AS BIGINT) AS ga4_active_users,
        CAST(coalesce(gsc_clicks, 0) AS BIGINT) AS gsc_clicks, CAST(coalesce(gsc_impressions, 0) AS BIGINT) AS gsc_impressions,
        CASE WHEN coalesce(total_leads, 0) > 0 THEN CAST(coalesce(meta_spend, 0) AS DOUBLE) / total_leads ELSE 0.0 END AS cpl
    FROM w_dk_spine s
    LEFT JOIN w_dk_leads USING (date) LEFT JOIN w_dk_appts USING (date) LEFT JOIN w_dk_stage USING (date)
    LEFT JOIN w_dk_created USING (date) LEFT JOIN w_dk_spend USING (date) LEFT JOIN w_dk_sess USING (date) LEFT JOIN w_dk_search USING (date)
)
SELECT * FROM w_dk
