-- Distinct deals created in the window credited to reps by stage bucket.
, new AS (SELECT * FROM w_opps_named WHERE CAST(created_at + INTERVAL 10 HOUR AS DATE) BETWEEN {since} AND {until}),
direct AS (
    SELECT opportunity_id, assigned_to AS user_id FROM new WHERE assigned_to IS NOT NULL
    UNION ALL SELECT f.opportunity_id, f.follower_user_id FROM w_followers f JOIN new USING (opportunity_id)
),
orphan AS (SELECT * FROM new WHERE contact_id IS NOT NULL AND opportunity_id NOT IN (SELECT opportunity_id FROM direct)),
cf AS (SELECT DISTINCT o.contact_id, f.follower_user_id AS user_id FROM w_followers f JOIN w_opps o USING (opportunity_id)),
credited AS (
    SELECT opportunity_id, user_id FROM direct
    UNION ALL SELECT o.opportunity_id, cf.user_id FROM orphan o JOIN cf USING (contact_id)
)
SELECT c.user_id, n.funnel_step AS stage_bucket, count(DISTINCT c.opportunity_id) AS n_opportunities
FROM credited c JOIN new n USING (opportunity_id) WHERE c.user_id IS NOT NULL GROUP BY 1, 2
