-- UTM values of each contact's latest form submission URL.
, lu AS (
    SELECT * FROM w_subs WHERE contact_id IS NOT NULL AND kind = 'form'
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY submitted_at DESC NULLS LAST, submission_id DESC) = 1
)
SELECT contact_id, submission_id,
    CASE WHEN contains(page_url, 'utm_source=') THEN regexp_extract(page_url, 'utm_source=([^&#]*)', 1) END AS utm_source,
    CASE WHEN contains(page_url, 'utm_medium=') THEN regexp_extract(page_url, 'utm_medium=([^&#]*)', 1) END AS utm_medium,
    coalesce(nullif(campaign, ''), CASE WHEN contains(page_url, 'utm_campaign=') THEN regexp_extract(page_url, 'utm_campaign=([^&#]*)', 1) END) AS utm_campaign,
    coalesce(nullif(utm_content, ''), CASE WHEN contains(page_url, 'utm_content=') THEN regexp_extract(page_url, 'utm_content=([^&#]*)', 1) END) AS utm_content
FROM lu
