-- Conversions of the window per counsellor of the contact's latest valid appointment, type and month.
, won AS (
    SELECT * FROM w_conversion_events WHERE conversion_date BETWEEN {since} AND {until}
    QUALIFY row_number() OVER (PARTITION BY contact_id, conversion_type ORDER BY conversion_date DESC, opportunity_id DESC) = 1
),
last_appt AS (
    SELECT contact_id, calendar_id FROM w_appts WHERE contact_id IS NOT NULL AND is_valid
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY start_time DESC NULLS LAST, appointment_id DESC) = 1
)
SELECT counsellor_user_id, counsellor_name, conversion_type, CAST(date_trunc('month', conversion_date) AS DATE) AS period_start, count(*) AS conversions
FROM won JOIN last_appt USING (contact_id) JOIN w_calendars USING (calendar_id)
WHERE counsellor_user_id IS NOT NULL
GROUP BY ALL
