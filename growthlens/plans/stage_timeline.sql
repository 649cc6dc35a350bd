-- Latest observed deal stage per contact and local day.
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
)
SELECT contact_id, CAST(observed_at + INTERVAL 10 HOUR AS DATE) AS obs_date, arg_max(stage, (observed_at, stage)) AS stage
FROM obs WHERE contact_id IS NOT NULL AND stage IS NOT NULL
GROUP BY 1, 2
