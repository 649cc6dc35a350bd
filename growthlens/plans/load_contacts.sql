-- Current contact rows with touch, UTM and visa fields.
SELECT contact_id, contact_name, email, phone, date_added, date_updated, source, assigned_user_id, city, country,
    first_attribution_source, first_attribution_medium, first_attribution_form, latest_attribution_source,
    latest_attribution_medium, latest_attribution_form, attribution_campaign, visa_type
FROM w_contacts
