-- Best messaging channel and lead platform per contact.
, cc_best AS (
    SELECT contact_id, channel AS best_channel, conversation_id FROM w_convs WHERE contact_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY
        CASE channel WHEN 'Facebook' THEN 0 WHEN 'Instagram' THEN 1 WHEN 'WhatsApp' THEN 2 WHEN 'TikTok' THEN 3 ELSE 4 END,
        last_message_at DESC NULLS LAST, conversation_id DESC) = 1
),
cc_sub AS (
    SELECT contact_id, event_source,
        lower(coalesce(referrer, '')) AS ref,
        lower(coalesce(CASE WHEN contains(page_url, 'utm_source=') THEN regexp_extract(page_url, 'utm_source=([^&#]*)', 1) END, '')) AS src
    FROM w_subs WHERE contact_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY submitted_at DESC NULLS LAST, submission_id DESC) = 1
)
SELECT coalesce(b.contact_id, s.contact_id) AS contact_id, b.best_channel, b.conversation_id,
    coalesce(
        CASE WHEN contains(s.ref, 'facebook') OR contains(s.src, 'facebook') OR s.ref = 'fb' OR s.src = 'fb' THEN 'Facebook'
             WHEN contains(s.ref, 'instagram') OR contains(s.src, 'instagram') OR s.ref = 'ig' OR s.src = 'ig' THEN 'Instagram' END,
        nullif(s.event_source, ''), b.best_channel) AS lead_platform
FROM cc_best b FULL JOIN cc_sub s ON b.contact_id = s.contact_id
