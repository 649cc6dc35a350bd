-- First staff message to each contact created in the window, and the wait for it.
, fresh AS (
    SELECT contact_id, date_added FROM w_contacts
    WHERE CAST(date_added + INTERVAL 10 HOUR AS DATE) BETWEEN {since} AND {until} AND coalesce(contact_name, '') NOT IN ('insta user', 'insta ai')
),
answers AS (
    SELECT f.contact_id, m.date_added AS responded_at, m.user_id, m.message_type
    FROM fresh f JOIN w_messages m ON m.contact_id = f.contact_id AND m.date_added >= f.date_added
    WHERE m.direction = 'outbound' AND length(m.user_id) > 0 AND NOT starts_with(m.message_type, 'TYPE_ACTIVITY_')
    QUALIFY row_number() OVER (PARTITION BY f.contact_id ORDER BY m.date_added, m.message_id) = 1
)
SELECT contact_id, date_added, responded_at, user_id, message_type,
    CAST(floor(epoch_us(responded_at - date_added) / 60000000) AS BIGINT) AS wait_minutes
FROM fresh LEFT JOIN answers USING (contact_id)
