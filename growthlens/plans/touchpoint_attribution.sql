-- Credit of each conversion in the window, shared equally by the earlier fills of its contact, by source.
, won AS (
    SELECT contact_id, conversion_type, conversion_date FROM w_conversion_events WHERE conversion_date BETWEEN {since} AND {until}
    QUALIFY row_number() OVER (PARTITION BY contact_id, conversion_type ORDER BY conversion_date DESC, opportunity_id DESC) = 1
),
touched AS (
    SELECT w.contact_id, w.conversion_type, CASE WHEN s.submission_id IS NULL THEN 'No touch' ELSE coalesce(s.event_source, 'Unknown') END AS source
    FROM won w LEFT JOIN w_subs_counted s
        ON s.contact_id = w.contact_id AND CAST(s.submitted_at + INTERVAL 10 HOUR AS DATE) <= w.conversion_date
),
shared AS (SELECT *, CAST(1 AS DOUBLE) / count(*) OVER (PARTITION BY contact_id, conversion_type) AS share FROM touched)
SELECT conversion_type, source, sum(share) AS credit, count(DISTINCT contact_id) AS conversions FROM shared GROUP BY conversion_type, source
