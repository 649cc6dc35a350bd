-- Daily ad rows with restated pulls resolved and lead actions summed.
SELECT account_id, campaign_id, campaign_name, objective, date, country, spend, impressions, reach, clicks, link_clicks,
    total_leads, messaging_leads, call_leads, result_event, result_count
FROM w_ads
