-- Campaign key to the ad account carrying it on the latest date.
, ca AS (
    SELECT nullif(regexp_replace(replace(replace(replace(replace(replace(replace(lower(campaign_name),
            '%7c', '|'), '%2f', '/'), '%2b', '+'), '%20', ' '), '%26', '&'), '+', ' '), '[^a-z0-9]', '', 'g'), '') AS campaign_key,
        account_id, campaign_id, try_strptime(date_start, '%Y-%m-%d')::DATE AS d
    FROM ad_insights WHERE length(campaign_name) > 0
)
SELECT campaign_key, arg_max(account_id, (d, -account_id)) AS account_id, count(DISTINCT campaign_id) AS n_campaigns
FROM ca WHERE campaign_key IS NOT NULL GROUP BY campaign_key
