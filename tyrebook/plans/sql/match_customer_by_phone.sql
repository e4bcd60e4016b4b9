-- Per (tenant, trimmed checkout phone), the highest-id regular customer with exactly that phone.
WITH l AS (
  SELECT DISTINCT business_id, regexp_replace(phone, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS phone
  FROM sale_requests
  WHERE phone IS NOT NULL AND regexp_replace(phone, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') <> ''
), c AS (
  SELECT business_id, phone, max(id) AS customer_id, count(*) AS matches
  FROM customers WHERE business_id IS NOT NULL AND customer_type = 'Regular Customer'
  GROUP BY business_id, phone
)
SELECT l.business_id, l.phone, c.customer_id, coalesce(c.matches, 0) AS matches
FROM l LEFT JOIN c ON c.business_id = l.business_id AND c.phone = l.phone
