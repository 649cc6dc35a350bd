-- Current appointments with outcome bucket, calendar name and paid amount.
SELECT appointment_id, contact_id, calendar_id, calendar_name, appointment_status, canonical_outcome, start_time,
    date_added, title, amount_paid
FROM w_appts
