-- Contact ids referenced in the 30 days before the load time that have no contact row.
, refs AS (
    SELECT contact_id, 'opportunities' AS t, updated_at AS seen FROM w_opps
    UNION ALL SELECT contact_id, 'appointments', date_added FROM w_appts
    UNION ALL SELECT contact_id, 'submissions', submitted_at FROM w_subs
    UNION ALL SELECT contact_id, 'conversations', landed_at FROM crm_conversations
    UNION ALL SELECT contact_id, 'messages', date_added FROM w_messages
    UNION ALL SELECT contact_id, 'payments', created_at FROM w_payments
)
SELECT contact_id, CAST(count(DISTINCT t) AS INTEGER) AS n_tables, max(seen) AS last_seen
FROM refs
WHERE contact_id IS NOT NULL AND seen >= {load_as_of} - INTERVAL 30 DAY AND seen <= {load_as_of}
  AND contact_id NOT IN (SELECT contact_id FROM crm_contacts WHERE contact_id IS NOT NULL)
GROUP BY contact_id
