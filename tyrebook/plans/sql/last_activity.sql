-- Latest sale, payment or stock entry per tenant, compared as ISO text.
SELECT business_id, max(t) AS last_activity FROM (
  SELECT business_id, strftime(created_at, '%Y-%m-%dT%H:%M:%S') AS t FROM invoices
  UNION ALL SELECT business_id, strftime(created_at, '%Y-%m-%dT%H:%M:%S') FROM payments
  UNION ALL SELECT business_id, strftime(date_added, '%Y-%m-%d') FROM stock
) WHERE business_id IS NOT NULL AND t IS NOT NULL
GROUP BY business_id
