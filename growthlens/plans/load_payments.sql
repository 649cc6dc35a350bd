-- Current payments with net amount, local date and counsellor.
SELECT payment_id, contact_id, status, amount, amount_refunded, net, currency, payment_provider, counsellor, created_at, local_date
FROM w_payments
