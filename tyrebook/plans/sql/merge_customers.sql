-- Customers merged into a later registration with the same phone, and the invoices that move.
WITH people AS (
    SELECT id, business_id, max(id) OVER (PARTITION BY business_id, trim(phone, e' \t\n\r')) AS merged_into
    FROM customers
    WHERE customer_type = 'Regular Customer' AND business_id IS NOT NULL AND trim(phone, e' \t\n\r') <> ''
)
SELECT p.business_id, p.id AS customer_id, merged_into, count(i.id) AS invoices_moved
FROM people p LEFT JOIN invoices i ON i.customer_id = p.id AND i.business_id = p.business_id
WHERE p.id <> merged_into GROUP BY ALL
