-- Every form and survey fill of the website leads of the window, with their latest deal and office.
, latest AS (SELECT contact_id, CAST(max(submitted_at) + INTERVAL 10 HOUR AS DATE) AS d FROM w_subs WHERE contact_id IS NOT NULL GROUP BY contact_id),
cohort AS (
    SELECT contact_id, email FROM w_contacts LEFT JOIN latest USING (contact_id)
    WHERE canonical_source IN ('website_form', 'organic_seo')
        AND (CAST(date_added + INTERVAL 10 HOUR AS DATE) BETWEEN {since} AND {until} OR d BETWEEN {since} AND {until})
),
deal AS (
    SELECT contact_id, pipeline_name, stage_name, status FROM w_opps_named WHERE contact_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY created_at DESC, opportunity_id DESC) = 1
),
meeting AS (
    SELECT contact_id, calendar_name FROM w_appts WHERE is_valid AND contact_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY start_time DESC, appointment_id DESC) = 1
)
SELECT s.submission_id, s.contact_id, c.email, s.kind, s.submitted_at, s.page_url, coalesce(s.display_name, '(unnamed)') AS form_name, s.event_source,
    d.pipeline_name, d.stage_name, d.status AS deal_status,
    CASE WHEN m.calendar_name IS NULL THEN 'Unassigned'
         WHEN contains(lower(m.calendar_name), 'melb') OR contains(lower(m.calendar_name), 'geelong') THEN 'Melbourne'
         WHEN contains(lower(m.calendar_name), 'sydney') OR contains(lower(m.calendar_name), 'parramatta') THEN 'Sydney'
         WHEN contains(lower(m.calendar_name), 'online') THEN 'Online' ELSE 'Other' END AS office
FROM w_subs s JOIN cohort c USING (contact_id) LEFT JOIN deal d USING (contact_id) LEFT JOIN meeting m USING (contact_id)
