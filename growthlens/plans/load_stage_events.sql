-- Deal stage-change events from activity messages.
SELECT event_id, opportunity_id, contact_id, pipeline, old_stage, new_stage, changed_at FROM w_stage_events
