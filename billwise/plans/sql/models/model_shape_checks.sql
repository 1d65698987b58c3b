SELECT 'stg_customers.email.valid_email' AS check_name, customer_id AS id, email AS value
FROM stg_customers WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[^@\s]+@[^@\s]+\.[^@\s]+')
UNION ALL
SELECT 'stg_customers.country.expression', customer_id, country
FROM stg_customers WHERE country IS NOT NULL AND NOT regexp_full_match(country, '[A-Z]{2}')
UNION ALL
SELECT 'stg_invoices.subscription_id.relationships', i.invoice_id, i.subscription_id
FROM stg_invoices i
WHERE i.subscription_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_subscriptions s WHERE s.subscription_id = i.subscription_id)
