-- Valid weekday appointments per calendar and UTC meeting date of the window.
SELECT a.calendar_id, c.calendar_name, CAST(a.start_time AS DATE) AS meeting_date, count(*) AS appointments,
    count(*) FILTER (WHERE canonical_outcome = 'show') AS showed, count(*) FILTER (WHERE canonical_outcome = 'noshow') AS noshow,
    count(*) FILTER (WHERE canonical_outcome = 'cancelled') AS cancelled, count(*) FILTER (WHERE canonical_outcome = 'pending') AS pending,
    count(*) FILTER (WHERE amount_paid > 0) AS paid
FROM w_appts a LEFT JOIN w_calendars c ON c.calendar_id = a.calendar_id
WHERE a.is_valid AND CAST(a.start_time AS DATE) BETWEEN {since} AND {until} AND isodow(CAST(a.start_time AS DATE)) <= 5
GROUP BY a.calendar_id, c.calendar_name, CAST(a.start_time AS DATE)
