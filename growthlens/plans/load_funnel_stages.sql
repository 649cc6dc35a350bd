-- One row per pipeline stage with order, type and funnel step.
SELECT pipeline_id, pipeline_name, pipeline_type, is_canonical, stage_id, stage_name, stage_order, funnel_step FROM w_stages
