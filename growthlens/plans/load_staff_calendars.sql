-- Calendar dimension with each calendar's counsellor.
SELECT calendar_id, calendar_name, is_active, counsellor_user_id, counsellor_name FROM w_calendars
