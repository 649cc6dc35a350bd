-- Bookings per Monday week of local booking date and counsellor.
, a AS (
    SELECT c.counsellor_user_id, a.calendar_name, CAST(a.date_added + INTERVAL 10 HOUR AS DATE) AS d
    FROM w_appts a JOIN w_calendars c ON c.calendar_id = a.calendar_id AND c.counsellor_user_id IS NOT NULL
    WHERE a.canonical_outcome <> 'cancelled'
)
SELECT d - CAST(isodow(d) - 1 AS INTEGER) AS week_start, counsellor_user_id,
    count(*) FILTER (WHERE contains(lower(coalesce(calendar_name, '')), 'online')) AS online,
    count(*) FILTER (WHERE NOT contains(lower(coalesce(calendar_name, '')), 'online')) AS onsite,
    count(*) AS total
FROM a GROUP BY 1, 2
