-- Normalized warehouse tables over the raw feeds, as DuckDB common table
-- expressions.  Every query check starts with these definitions.
-- Parameters: {since} {until} {prior_since} {prior_until} {as_of} {load_as_of}.
WITH RECURSIVE
w_contacts_cur AS (
    SELECT * FROM crm_contacts WHERE contact_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY landed_at DESC NULLS LAST, date_updated DESC NULLS LAST,
        contact_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, date_added DESC NULLS LAST,
        source DESC NULLS LAST, assigned_to DESC NULLS LAST, country DESC NULLS LAST, city DESC NULLS LAST,
        tags DESC NULLS LAST, custom_fields DESC NULLS LAST, attributions DESC NULLS LAST) = 1
),
w_contacts AS (
    SELECT contact_id, contact_name, email, phone, date_added, date_updated, source,
        assigned_to AS assigned_user_id, city, country,
        coalesce(nullif(attributions[1].utm_session_source, ''), nullif(attributions[1].source, '')) AS first_attribution_source,
        CASE WHEN lower(c_medium) IN ('organic', 'gbp', 'gmb') THEN c_medium
             ELSE coalesce(nullif(attributions[1].utm_medium, ''), nullif(attributions[1].medium, '')) END AS first_attribution_medium,
        nullif(attributions[1].form_name, '') AS first_attribution_form,
        coalesce(nullif(attributions[-1].utm_session_source, ''), nullif(attributions[-1].source, '')) AS latest_attribution_source,
        CASE WHEN lower(c_medium) IN ('organic', 'gbp', 'gmb') THEN c_medium
             ELSE coalesce(nullif(attributions[-1].utm_medium, ''), nullif(attributions[-1].medium, '')) END AS latest_attribution_medium,
        nullif(attributions[-1].form_name, '') AS latest_attribution_form,
        coalesce(nullif(c_campaign, ''), nullif(attributions[-1].utm_campaign, ''), nullif(attributions[1].utm_campaign, ''),
                 nullif(attributions[-1].campaign, ''), nullif(attributions[1].campaign, '')) AS attribution_campaign,
        c_visa AS visa_type,
        tags,
        c_lead_source AS stored_lead_source,
        CASE
            WHEN contains(lower(source), 'facebook') OR contains(lower(source), 'instagram') OR contains(lower(source), 'meta')
              OR contains(lower(source), ' fb') OR contains(lower(source), 'ig ') OR contains(lower(source), 'ig_') THEN 'meta_paid'
            WHEN contains(lower(source), 'google') OR contains(lower(source), 'seo') OR contains(lower(source), 'organic') THEN 'organic_seo'
            WHEN contains(lower(source), 'chat') OR contains(lower(source), 'bot') THEN 'chatbot'
            WHEN contains(lower(source), 'refer') THEN 'referral'
            WHEN contains(lower(source), 'form') OR contains(lower(source), 'contact us') OR contains(lower(source), 'website')
              OR contains(lower(source), 'homepage') THEN 'website_form'
            WHEN contains(lower(source), 'survey') OR contains(lower(source), 'quiz') OR contains(lower(source), 'calculator') THEN 'survey'
            ELSE 'other' END AS canonical_source
    FROM (
        SELECT *,
            list_filter(custom_fields, lambda f: f.field_key = 'utm_medium' AND f.value <> '')[-1].value AS c_medium,
            list_filter(custom_fields, lambda f: f.field_key = 'utm_campaign' AND f.value <> '')[-1].value AS c_campaign,
            list_filter(custom_fields, lambda f: f.field_key = 'visa_type' AND f.value <> '')[-1].value AS c_visa,
            list_filter(custom_fields, lambda f: f.field_key = 'lead_source' AND f.value <> '')[-1].value AS c_lead_source
        FROM w_contacts_cur
    )
),
w_stages AS (
    SELECT p.pipeline_id, p.name AS pipeline_name,
        CASE p.name WHEN 'L2C - Education' THEN 'admissions' WHEN 'CLT - Onshore Admission' THEN 'admissions'
            WHEN 'L2C - VISA' THEN 'visa' WHEN 'CLT - VISA' THEN 'visa' WHEN 'L2C - Skill Migration' THEN 'visa'
            WHEN 'Accounts' THEN 'accounts' END AS pipeline_type,
        p.name IN ('L2C - Education', 'CLT - Onshore Admission', 'L2C - VISA', 'CLT - VISA', 'L2C - Skill Migration', 'Accounts') AS is_canonical,
        s.st.stage_id AS stage_id, s.st.name AS stage_name, CAST(s.pos - 1 AS INTEGER) AS stage_order,
        CASE
            WHEN contains(lower(s.st.name), 'new lead') OR contains(lower(s.st.name), 'qualifier') OR contains(lower(s.st.name), 'pre sales') THEN 'lead'
            WHEN contains(lower(s.st.name), 'book') OR contains(lower(s.st.name), 'appointment') THEN 'booking'
            WHEN contains(lower(s.st.name), 'post consultation') OR lower(s.st.name) = 'show' THEN 'show'
            WHEN contains(lower(s.st.name), 'initial req') OR contains(lower(s.st.name), 'initial received') THEN 'initial_requested'
            WHEN contains(lower(s.st.name), 'paid') OR contains(lower(s.st.name), 'payment') THEN 'paid'
            WHEN contains(lower(s.st.name), 'coe') OR contains(lower(s.st.name), 'voe') OR lower(s.st.name) = 'won' THEN 'coe_voe'
            ELSE 'other' END AS funnel_step
    FROM crm_pipelines p,
        (SELECT pipeline_id AS pid, unnest(stages) AS st, generate_subscripts(stages, 1) AS pos FROM crm_pipelines) s
    WHERE s.pid = p.pipeline_id
),
w_pipelines AS (SELECT DISTINCT pipeline_id, pipeline_name, pipeline_type, is_canonical FROM w_stages),
w_members AS (
    SELECT calendar_id, m.user_id, m.name, m.first_name, m.last_name, m.email, m.deleted, pos - 1 AS pos
    FROM (SELECT calendar_id, unnest(team_members) AS m, generate_subscripts(team_members, 1) AS pos FROM crm_calendars)
    WHERE m.user_id IS NOT NULL
),
w_users AS (
    SELECT user_id,
        arg_min_null(CASE WHEN length(trim(name)) > 0 THEN name ELSE first_name || ' ' || last_name END, (calendar_id, pos)) AS full_name,
        arg_min_null(first_name, (calendar_id, pos)) AS first_name,
        bool_or(pos = 0) AS is_owner
    FROM w_members GROUP BY user_id
),
w_calendars AS (
    SELECT c.calendar_id, regexp_replace(c.name, '^\s+|\s+$', '', 'g') AS calendar_name, c.is_active,
        coalesce(bn.u, bm.u) AS counsellor_user_id, u.full_name AS counsellor_name
    FROM crm_calendars c
    LEFT JOIN (
        SELECT c2.calendar_id, arg_min(o.user_id, (-length(o.first_name), o.user_id)) AS u
        FROM crm_calendars c2 JOIN w_users o ON o.is_owner AND length(o.first_name) > 0
            AND contains(lower(regexp_replace(c2.name, '^\s+|\s+$', '', 'g')), lower(o.first_name))
        GROUP BY c2.calendar_id
    ) bn ON bn.calendar_id = c.calendar_id
    LEFT JOIN (
        SELECT m.calendar_id, arg_min(m.user_id, m.pos) AS u
        FROM w_members m JOIN w_users o ON o.user_id = m.user_id AND o.is_owner
        GROUP BY m.calendar_id
    ) bm ON bm.calendar_id = c.calendar_id
    LEFT JOIN w_users u ON u.user_id = coalesce(bn.u, bm.u)
),
w_opps_cur AS (
    SELECT * FROM crm_opportunities WHERE opportunity_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY landed_at DESC NULLS LAST, updated_at DESC NULLS LAST,
        contact_id DESC NULLS LAST, name DESC NULLS LAST, pipeline_id DESC NULLS LAST, stage_id DESC NULLS LAST,
        status DESC NULLS LAST, monetary_value DESC NULLS LAST, assigned_to DESC NULLS LAST, source DESC NULLS LAST,
        lost_reason DESC NULLS LAST, days DESC NULLS LAST, created_at DESC NULLS LAST, last_stage_change_at DESC NULLS LAST,
        last_status_change_at DESC NULLS LAST, country DESC NULLS LAST, city DESC NULLS LAST,
        followers DESC NULLS LAST, contact DESC NULLS LAST) = 1
),
w_opps AS (
    SELECT opportunity_id, contact_id, pipeline_id, stage_id, status,
        CAST(coalesce(monetary_value, 0) AS DOUBLE) AS monetary_value,
        CAST(coalesce(days, 0) AS INTEGER) AS days_in_pipeline,
        CASE
            WHEN source IS NULL OR source = '' THEN 'other'
            WHEN contains(lower(source), 'facebook') OR contains(lower(source), 'instagram') OR contains(lower(source), 'meta')
              OR contains(lower(source), ' fb') OR contains(lower(source), 'ig ') OR contains(lower(source), 'ig_') THEN 'meta_paid'
            WHEN contains(lower(source), 'google') OR contains(lower(source), 'seo') OR contains(lower(source), 'organic') THEN 'organic_seo'
            WHEN contains(lower(source), 'chat') OR contains(lower(source), 'bot') THEN 'chatbot'
            WHEN contains(lower(source), 'refer') THEN 'referral'
            WHEN contains(lower(source), 'form') OR contains(lower(source), 'contact us') OR contains(lower(source), 'website')
              OR contains(lower(source), 'homepage') THEN 'website_form'
            WHEN contains(lower(source), 'survey') OR contains(lower(source), 'quiz') OR contains(lower(source), 'calculator') THEN 'survey'
            ELSE 'other' END AS canonical_source,
        CASE
            WHEN contains(lower(lost_reason), 'not eligible') OR contains(lower(lost_reason), 'not qualified')
              OR contains(lower(lost_reason), 'doesn''t qualify') OR contains(lower(lost_reason), 'no points')
              OR contains(lower(lost_reason), 'ineligible') THEN 'not_qualified'
            WHEN contains(lower(lost_reason), 'no response') OR contains(lower(lost_reason), 'unreachable')
              OR contains(lower(lost_reason), 'ghost') OR contains(lower(lost_reason), 'no answer')
              OR contains(lower(lost_reason), 'did not respond') OR contains(lower(lost_reason), 'not responding') THEN 'no_response'
            WHEN contains(lower(lost_reason), 'budget') OR contains(lower(lost_reason), 'too expensive') OR contains(lower(lost_reason), 'cost')
              OR contains(lower(lost_reason), 'afford') OR contains(lower(lost_reason), 'price') THEN 'budget'
            WHEN contains(lower(lost_reason), 'competitor') OR contains(lower(lost_reason), 'went elsewhere')
              OR contains(lower(lost_reason), 'other agent') THEN 'competitor'
            ELSE 'other' END AS canonical_loss_reason,
        created_at, updated_at, last_stage_change_at,
        coalesce(nullif(contact.city, ''), nullif(city, '')) AS city,
        coalesce(nullif(contact.country, ''), nullif(country, '')) AS country,
        name, assigned_to, source, lost_reason, last_status_change_at, followers
    FROM w_opps_cur
),
w_opps_named AS (
    SELECT o.*, p.pipeline_name, p.pipeline_type, s.stage_name, s.stage_order, s.funnel_step
    FROM w_opps o LEFT JOIN w_pipelines p ON p.pipeline_id = o.pipeline_id LEFT JOIN w_stages s ON s.stage_id = o.stage_id
),
w_followers AS (
    SELECT DISTINCT opportunity_id, f AS follower_user_id
    FROM (SELECT opportunity_id, unnest(followers) AS f FROM w_opps) WHERE f IS NOT NULL AND f <> ''
),
w_appts_cur AS (
    SELECT * FROM crm_appointments WHERE appointment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY landed_at DESC NULLS LAST,
        contact_id DESC NULLS LAST, calendar_id DESC NULLS LAST, appointment_status DESC NULLS LAST,
        start_time DESC NULLS LAST, end_time DESC NULLS LAST, date_added DESC NULLS LAST, title DESC NULLS LAST,
        payment_details DESC NULLS LAST, payment DESC NULLS LAST, meta_payment DESC NULLS LAST) = 1
),
w_appts AS (
    SELECT a.appointment_id, a.contact_id, a.calendar_id, c.calendar_name, a.appointment_status,
        CASE
            WHEN contains(lower(a.appointment_status), 'showed') OR lower(a.appointment_status) = 'show' THEN 'show'
            WHEN contains(lower(a.appointment_status), 'noshow') OR contains(lower(a.appointment_status), 'no-show')
              OR contains(lower(a.appointment_status), 'no show') THEN 'noshow'
            WHEN contains(lower(a.appointment_status), 'cancel') OR contains(lower(a.appointment_status), 'invalid') THEN 'cancelled'
            ELSE 'pending' END AS canonical_outcome,
        a.start_time, a.date_added, a.title,
        coalesce(
            nullif(try_cast(a.payment_details.amountPaid AS DOUBLE), 0), nullif(try_cast(a.payment_details.amount_paid AS DOUBLE), 0),
            nullif(try_cast(a.payment_details.totalAmount AS DOUBLE), 0), nullif(try_cast(a.payment_details.amount AS DOUBLE), 0),
            nullif(try_cast(a.payment.amountPaid AS DOUBLE), 0), nullif(try_cast(a.payment.amount_paid AS DOUBLE), 0),
            nullif(try_cast(a.payment.totalAmount AS DOUBLE), 0), nullif(try_cast(a.payment.amount AS DOUBLE), 0),
            nullif(try_cast(a.meta_payment.amountPaid AS DOUBLE), 0), nullif(try_cast(a.meta_payment.amount_paid AS DOUBLE), 0),
            nullif(try_cast(a.meta_payment.totalAmount AS DOUBLE), 0), nullif(try_cast(a.meta_payment.amount AS DOUBLE), 0)
        ) AS amount_paid,
        a.end_time,
        (a.appointment_status IS NULL OR lower(a.appointment_status) <> 'invalid') AS is_valid
    FROM w_appts_cur a LEFT JOIN w_calendars c ON c.calendar_id = a.calendar_id
),
w_subs AS (
    SELECT submission_id, kind, nullif(contact_id, '') AS contact_id,
        CASE WHEN kind = 'survey' THEN nullif(survey_name, '')
             ELSE coalesce(nullif(others.facebook_form_name, ''), nullif(others.last_attribution_source.form_name, ''),
                           nullif(trim(form_name), ''), nullif(others.event_data.parent_name, '')) END AS display_name,
        nullif(email, '') AS email, created_at AS submitted_at,
        nullif(others.last_attribution_source.session_source, '') AS session_source,
        nullif(others.last_attribution_source.campaign, '') AS campaign,
        nullif(others.last_attribution_source.utm_content, '') AS utm_content,
        nullif(others.event_data.source, '') AS event_source,
        nullif(others.event_data.referrer, '') AS referrer,
        nullif(others.event_data.page_url, '') AS page_url,
        CASE WHEN nullif(others.event_data.page_url, '') IS NULL THEN '/'
             ELSE coalesce(nullif(regexp_replace(lower(regexp_extract(others.event_data.page_url,
                 '^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)', 1)), '/+$', ''), ''), '/') END AS page_path,
        form_name, survey_name
    FROM crm_submissions WHERE submission_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY submission_id) = 1
),
w_subs_counted AS (
    SELECT * FROM w_subs WHERE contact_id IS NOT NULL
        AND (kind = 'survey' OR (display_name IS NOT NULL AND NOT starts_with(display_name, 'Query Management')))
),
w_convs_parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(last_message_date), '[0-9]+') THEN make_timestamp(CAST(trim(last_message_date) AS BIGINT) * 1000)
             WHEN regexp_extract(trim(last_message_date), '^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)', 1) <> ''
             THEN try_cast(replace(regexp_extract(trim(last_message_date), '^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)', 1), 'T', ' ') AS TIMESTAMP)
        END AS last_at,
        CASE WHEN regexp_full_match(trim(date_added), '[0-9]+') THEN make_timestamp(CAST(trim(date_added) AS BIGINT) * 1000)
             WHEN regexp_extract(trim(date_added), '^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)', 1) <> ''
             THEN try_cast(replace(regexp_extract(trim(date_added), '^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)', 1), 'T', ' ') AS TIMESTAMP)
        END AS added_at
    FROM crm_conversations WHERE conversation_id IS NOT NULL
),
w_convs AS (
    SELECT conversation_id, contact_id,
        CASE
            WHEN contains(upper(last_message_type), 'FACEBOOK') OR upper(last_message_type) = 'TYPE_FB_MESSENGER' THEN 'Facebook'
            WHEN contains(upper(last_message_type), 'INSTAGRAM') THEN 'Instagram'
            WHEN contains(upper(last_message_type), 'WHATSAPP') THEN 'WhatsApp'
            WHEN contains(upper(last_message_type), 'TIKTOK') THEN 'TikTok'
            WHEN contains(upper(last_message_type), 'GMB') THEN 'Google Business'
            WHEN contains(upper(last_message_type), 'LIVE_CHAT') OR contains(upper(last_message_type), 'WEBCHAT') THEN 'Web Chat'
            WHEN contains(upper(type), 'FACEBOOK') OR upper(type) = 'TYPE_FB_MESSENGER' THEN 'Facebook'
            WHEN contains(upper(type), 'INSTAGRAM') THEN 'Instagram'
            WHEN contains(upper(type), 'WHATSAPP') THEN 'WhatsApp'
            WHEN contains(upper(type), 'TIKTOK') THEN 'TikTok'
            WHEN contains(upper(type), 'GMB') THEN 'Google Business'
            WHEN contains(upper(type), 'LIVE_CHAT') OR contains(upper(type), 'WEBCHAT') THEN 'Web Chat'
            WHEN contains(upper(last_message_type), 'EMAIL') THEN 'Email'
            WHEN contains(upper(last_message_type), 'SMS') OR contains(upper(last_message_type), 'CALL')
              OR contains(upper(last_message_type), 'PHONE') OR contains(upper(last_message_type), 'VOICEMAIL')
              OR contains(upper(last_message_type), 'NO_SHOW') THEN 'Phone/SMS'
            ELSE 'Other' END AS channel,
        type AS conv_type, last_message_type, last_at AS last_message_at, added_at AS date_added
    FROM w_convs_parsed
    QUALIFY row_number() OVER (PARTITION BY conversation_id ORDER BY landed_at DESC NULLS LAST, last_at DESC NULLS LAST,
        contact_id DESC NULLS LAST, type DESC NULLS LAST, last_message_type DESC NULLS LAST,
        last_message_date DESC NULLS LAST, date_added DESC NULLS LAST) = 1
),
w_messages AS (
    SELECT * FROM crm_messages WHERE message_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY message_id) = 1
),
w_stage_events AS (
    SELECT message_id AS event_id, activity.data.id AS opportunity_id, contact_id, activity.data.pipeline AS pipeline,
        activity.data.stage.old_stage_name AS old_stage, activity.data.stage.new_stage_name AS new_stage, date_added AS changed_at
    FROM w_messages WHERE length(activity.data.stage.new_stage_name) > 0 AND activity.data.id IS NOT NULL
),
w_staff_messages AS (
    SELECT * FROM w_messages WHERE user_id IS NOT NULL AND NOT starts_with(message_type, 'TYPE_ACTIVITY')
),
w_payments AS (
    SELECT payment_id, contact_id, status, CAST(amount AS DOUBLE) AS amount, CAST(coalesce(amount_refunded, 0) AS DOUBLE) AS amount_refunded,
        CASE WHEN status = 'succeeded' THEN amount - coalesce(amount_refunded, 0) ELSE 0.0 END AS net,
        currency, payment_provider,
        CASE WHEN payment_provider = 'stripe' THEN
            CASE WHEN description IS NULL THEN NULL
                 WHEN starts_with(regexp_replace(description, '^(?i)refund for ', ''), 'Invoice') THEN 'other'
                 ELSE trim(split_part(regexp_replace(description, '^(?i)refund for ', ''), ' - ', 1)) END
        END AS counsellor,
        created_at, CAST(created_at + INTERVAL 10 HOUR AS DATE) AS local_date
    FROM crm_payments WHERE payment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY landed_at DESC NULLS LAST,
        contact_id DESC NULLS LAST, contact_email DESC NULLS LAST, amount DESC NULLS LAST, amount_refunded DESC NULLS LAST,
        currency DESC NULLS LAST, status DESC NULLS LAST, entity_type DESC NULLS LAST, entity_source_name DESC NULLS LAST,
        payment_provider DESC NULLS LAST, description DESC NULLS LAST, created_at DESC NULLS LAST, fulfilled_at DESC NULLS LAST) = 1
),
w_ads_cur AS (
    SELECT *, row_number() OVER () AS rid FROM (
        SELECT * FROM ad_insights
        QUALIFY row_number() OVER (PARTITION BY account_id, campaign_id, date_start, country ORDER BY landed_at DESC NULLS LAST,
            campaign_name DESC NULLS LAST, objective DESC NULLS LAST, effective_status DESC NULLS LAST, spend DESC NULLS LAST,
            impressions DESC NULLS LAST, reach DESC NULLS LAST, frequency DESC NULLS LAST, clicks DESC NULLS LAST,
            inline_link_clicks DESC NULLS LAST, ctr DESC NULLS LAST, cpc DESC NULLS LAST, cpm DESC NULLS LAST,
            actions DESC NULLS LAST, video_thruplay_watched_actions DESC NULLS LAST) = 1
    )
),
w_ad_action_sums AS (
    SELECT rid, a.action_type AS t, sum(coalesce(try_cast(a.value AS DOUBLE), 0)) AS v
    FROM (SELECT rid, unnest(actions) AS a FROM w_ads_cur) GROUP BY rid, a.action_type
),
w_ad_offsite_pick AS (
    SELECT rid, t, v FROM w_ad_action_sums WHERE starts_with(t, 'offsite_conversion.') AND v > 0
    QUALIFY row_number() OVER (PARTITION BY rid ORDER BY v DESC, t ASC) = 1
),
w_ads AS (
    SELECT c.account_id, c.campaign_id, c.campaign_name, c.objective, try_strptime(c.date_start, '%Y-%m-%d')::DATE AS date, c.country,
        coalesce(try_cast(c.spend AS DECIMAL(12,2)), CAST(0 AS DECIMAL(12,2))) AS spend,
        try_cast(c.impressions AS BIGINT) AS impressions, try_cast(c.reach AS BIGINT) AS reach,
        try_cast(c.clicks AS BIGINT) AS clicks, try_cast(c.inline_link_clicks AS BIGINT) AS link_clicks,
        CAST(trunc(coalesce(ld.v, 0) + coalesce(px.v, 0) + coalesce(pc.v, 0)) AS INTEGER) AS total_leads,
        CAST(trunc(coalesce(ms.v, 0)) AS INTEGER) AS messaging_leads,
        CAST(trunc(coalesce(cl.v, 0)) AS INTEGER) AS call_leads,
        CASE WHEN coalesce(ld.v, 0) > 0 THEN 'lead' WHEN coalesce(px.v, 0) > 0 THEN 'offsite_conversion.fb_pixel_lead' ELSE op.t END AS result_event,
        CAST(trunc(CASE WHEN coalesce(ld.v, 0) > 0 THEN ld.v WHEN coalesce(px.v, 0) > 0 THEN px.v ELSE coalesce(op.v, 0) END) AS INTEGER) AS result_count,
        c.effective_status, c.date_start
    FROM w_ads_cur c
    LEFT JOIN w_ad_action_sums ld ON ld.rid = c.rid AND ld.t = 'lead'
    LEFT JOIN w_ad_action_sums px ON px.rid = c.rid AND px.t = 'offsite_conversion.fb_pixel_lead'
    LEFT JOIN w_ad_action_sums pc ON pc.rid = c.rid AND pc.t = 'offsite_conversion.fb_pixel_custom'
    LEFT JOIN w_ad_action_sums ms ON ms.rid = c.rid AND ms.t = 'onsite_conversion.messaging_conversation_started_7d'
    LEFT JOIN w_ad_action_sums cl ON cl.rid = c.rid AND cl.t = 'click_to_call_native_call_placed'
    LEFT JOIN w_ad_offsite_pick op ON op.rid = c.rid
),
w_web_raw AS (
    SELECT property_id, report, try_strptime(date, '%Y%m%d')::DATE AS date,
        CASE WHEN report = 'sessions' THEN dimensions.session_source END AS session_source,
        CASE WHEN report = 'sessions' THEN dimensions.session_medium END AS session_medium,
        CASE WHEN report IN ('sessions', 'pages', 'events') THEN dimensions.country END AS country,
        CASE WHEN report = 'sessions' THEN dimensions.city END AS city,
        CASE WHEN report = 'pages' THEN dimensions.page_path END AS page_path,
        CASE WHEN report = 'events' THEN dimensions.event_name END AS event_name,
        CASE WHEN report = 'search' THEN dimensions.dimension_name END AS dimension_name,
        CASE WHEN report = 'search' THEN dimensions.dimension_value END AS dimension_value,
        metrics.sessions AS sessions, metrics.engaged_sessions AS engaged_sessions, metrics.total_users AS total_users,
        metrics.active_users AS active_users, metrics.new_users AS new_users, metrics.page_views AS page_views,
        metrics.key_events AS key_events, metrics.event_count AS event_count, metrics.clicks AS clicks,
        metrics.impressions AS impressions, metrics.position AS position, metrics.bounce_rate AS bounce_rate,
        metrics.avg_session_duration AS avg_session_duration, metrics.ctr AS ctr, landed_at
    FROM web_reports WHERE try_strptime(date, '%Y%m%d') IS NOT NULL
),
w_web AS (
    SELECT property_id, report, date, row_key,
        session_source, session_medium, country, city, page_path, event_name, dimension_name, dimension_value,
        coalesce(sessions, 0) AS sessions, coalesce(engaged_sessions, 0) AS engaged_sessions, coalesce(total_users, 0) AS total_users,
        coalesce(active_users, 0) AS active_users, coalesce(new_users, 0) AS new_users, coalesce(page_views, 0) AS page_views,
        coalesce(key_events, 0) AS key_events, coalesce(event_count, 0) AS event_count, coalesce(clicks, 0) AS clicks,
        coalesce(impressions, 0) AS impressions, position, bounce_rate, avg_session_duration, ctr
    FROM (
        SELECT *, CASE report
            WHEN 'sessions' THEN concat_ws('|', report, session_source, session_medium, country, city)
            WHEN 'daily' THEN report
            WHEN 'pages' THEN concat_ws('|', report, page_path, country)
            WHEN 'events' THEN concat_ws('|', report, event_name, country)
            WHEN 'search' THEN concat_ws('|', report, dimension_name, dimension_value)
            ELSE report END AS row_key
        FROM w_web_raw
    )
    QUALIFY row_number() OVER (PARTITION BY property_id, report, date, row_key ORDER BY landed_at DESC NULLS LAST,
        session_source DESC NULLS LAST, session_medium DESC NULLS LAST, country DESC NULLS LAST, city DESC NULLS LAST,
        page_path DESC NULLS LAST, event_name DESC NULLS LAST, dimension_name DESC NULLS LAST, dimension_value DESC NULLS LAST,
        sessions DESC NULLS LAST, engaged_sessions DESC NULLS LAST, total_users DESC NULLS LAST, active_users DESC NULLS LAST,
        new_users DESC NULLS LAST, page_views DESC NULLS LAST, key_events DESC NULLS LAST, event_count DESC NULLS LAST,
        clicks DESC NULLS LAST, impressions DESC NULLS LAST, position DESC NULLS LAST, bounce_rate DESC NULLS LAST,
        avg_session_duration DESC NULLS LAST, ctr DESC NULLS LAST) = 1
),
w_ad_leads AS (
    SELECT lead_id, ad_id, campaign_id, form_id, created_time,
        list_filter(field_data, lambda f: f.name = 'email')[1]."values"[1] AS lead_email,
        list_filter(field_data, lambda f: f.name = 'phone_number')[1]."values"[1] AS lead_phone
    FROM ad_leads WHERE lead_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY lead_id) = 1
),
w_conversion_events AS (
    SELECT contact_id, CASE WHEN coe THEN 'COE' ELSE 'POC' END AS conversion_type, opportunity_id,
        CAST(coalesce(last_stage_change_at, last_status_change_at, updated_at) + INTERVAL 10 HOUR AS DATE) AS conversion_date,
        pipeline_name, stage_name, coalesce(last_stage_change_at, last_status_change_at, updated_at) AS conversion_at
    FROM (
        SELECT *,
            coalesce(pipeline_name IN ('L2C - Education', 'CLT - Onshore Admission')
                AND (stage_name IN ('COE Received', 'Initial Received') OR status = 'won'), false) AS coe,
            coalesce(pipeline_name = 'CLT - VISA' AND (stage_name IN ('Application Submitted', 'Acknowledgment Sent + Doc') OR status = 'won'), false) AS poc
        FROM w_opps_named WHERE contact_id IS NOT NULL
    ) WHERE coe OR poc
)
