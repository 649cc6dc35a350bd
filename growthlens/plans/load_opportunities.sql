-- Current deals with canonical source and loss reason.
SELECT opportunity_id, contact_id, pipeline_id, stage_id, status, monetary_value, days_in_pipeline, canonical_source,
    canonical_loss_reason, created_at, updated_at, last_stage_change_at, city, country
FROM w_opps
