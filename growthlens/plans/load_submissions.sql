-- Flattened form and survey fills.
SELECT submission_id, kind, contact_id, display_name, email, submitted_at, session_source, campaign, utm_content,
    event_source, referrer, page_url, page_path
FROM w_subs
