-- Net revenue, payments and payers per UTC date of the window.
SELECT CAST(created_at AS DATE) AS date,
    CAST(sum(CAST(amount AS DECIMAL(12,2)) - CAST(amount_refunded AS DECIMAL(12,2))) AS DECIMAL(14,2)) AS net,
    count(*) AS n_payments, count(DISTINCT contact_id) AS payers
FROM w_payments WHERE status = 'succeeded' AND CAST(created_at AS DATE) BETWEEN {since} AND {until}
GROUP BY 1
