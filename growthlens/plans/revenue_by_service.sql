-- Net revenue of the window by service line and city of the paying contacts.
, newest_deal AS (
    SELECT contact_id, pipeline_name FROM w_opps_named WHERE pipeline_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY created_at DESC NULLS LAST, opportunity_id DESC) = 1
)
SELECT CASE WHEN d.pipeline_name IS NULL THEN 'Paid consultations'
            WHEN d.pipeline_name LIKE '%VISA%' OR d.pipeline_name LIKE '%Onshore Admission%' THEN 'Visa applications'
            WHEN d.pipeline_name LIKE '%Education%' OR d.pipeline_name LIKE '%Admissions%' THEN 'Education placements'
            WHEN d.pipeline_name LIKE '%Skill%' THEN 'Skill Migration' ELSE 'Other' END AS service,
    CASE WHEN c.city ILIKE '%melb%' OR c.city ILIKE '%victoria%' THEN 'Melbourne'
         WHEN c.city ILIKE '%sydney%' OR c.city ILIKE '%wales%' THEN 'Sydney' ELSE 'Other AU' END AS city,
    CAST(sum(CAST(p.amount AS DECIMAL(12,2)) - CAST(p.amount_refunded AS DECIMAL(12,2))) AS DECIMAL(14,2)) AS net,
    count(DISTINCT p.contact_id) AS payers
FROM w_payments p JOIN w_contacts c USING (contact_id) LEFT JOIN newest_deal d USING (contact_id)
WHERE p.status = 'succeeded' AND CAST(p.created_at AS DATE) BETWEEN {since} AND {until}
GROUP BY 1, 2
