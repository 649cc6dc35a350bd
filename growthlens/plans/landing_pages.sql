-- Form fills against page traffic per normalized path, root excluded.
, f AS (
    SELECT page_path, count(DISTINCT submission_id) AS fills FROM w_subs
    WHERE kind = 'form' AND CAST(submitted_at + INTERVAL 10 HOUR AS DATE) BETWEEN {since} AND {until} GROUP BY page_path
),
t AS (
    SELECT coalesce(nullif(regexp_replace(lower(coalesce(page_path, '')), '/+$', ''), ''), '/') AS page_path, sum(active_users) AS active_users
    FROM w_web WHERE report = 'pages' AND date BETWEEN {since} AND {until} GROUP BY 1
)
SELECT coalesce(f.page_path, t.page_path) AS page_path, CAST(coalesce(fills, 0) AS BIGINT) AS fills,
    CAST(coalesce(active_users, 0) AS BIGINT) AS active_users,
    CASE WHEN active_users <> 0 THEN CAST(coalesce(fills, 0) AS DOUBLE) / active_users END AS fill_rate
FROM f FULL JOIN t ON f.page_path = t.page_path
WHERE coalesce(f.page_path, t.page_path) <> '/'
