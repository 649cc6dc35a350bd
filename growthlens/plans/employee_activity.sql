-- Staff touches in the window by the stage the lead was in that day, education pipeline.
, obs AS (
    SELECT contact_id, changed_at AS observed_at, new_stage AS stage FROM w_stage_events
    UNION ALL
    SELECT o.contact_id, o.created_at, f.old_stage
    FROM (SELECT opportunity_id, arg_min(old_stage, (changed_at, event_id)) AS old_stage FROM w_stage_events
          WHERE old_stage IS NOT NULL GROUP BY opportunity_id) f
    JOIN w_opps_named o USING (opportunity_id)
    UNION ALL
    SELECT contact_id, updated_at, stage_name FROM w_opps_named o
    WHERE NOT EXISTS (SELECT 1 FROM w_stage_events e WHERE e.opportunity_id = o.opportunity_id)
),
tl AS (
    SELECT contact_id, CAST(observed_at + INTERVAL 10 HOUR AS DATE) AS obs_date, arg_max(stage, (observed_at, stage)) AS stage
    FROM obs WHERE contact_id IS NOT NULL AND stage IS NOT NULL GROUP BY 1, 2
),
m AS (
    SELECT message_id, contact_id, user_id, direction, CAST(date_added + INTERVAL 10 HOUR AS DATE) AS msg_date
    FROM w_staff_messages WHERE contact_id IS NOT NULL
),
sm AS (SELECT m.*, t.stage FROM m ASOF LEFT JOIN tl t ON t.contact_id = m.contact_id AND m.msg_date >= t.obs_date),
scope AS (
    SELECT contact_id FROM w_opps_named WHERE starts_with(pipeline_name, 'L2C') AND contact_id IS NOT NULL
    GROUP BY contact_id HAVING arg_min(pipeline_name, (created_at, opportunity_id)) = 'L2C - Education'
)
SELECT user_id, stage, count(*) AS touches, count(DISTINCT contact_id) AS contacts
FROM sm WHERE msg_date BETWEEN {since} AND {until} AND coalesce(direction, '') <> 'inbound'
    AND contact_id IN (SELECT contact_id FROM scope)
GROUP BY user_id, stage
