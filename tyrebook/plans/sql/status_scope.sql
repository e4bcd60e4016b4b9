-- Rows per lifecycle status; NULL and '' read Active.
SELECT 'invoices' AS table_name, coalesce(nullif(sale_status, ''), 'Active') AS status, count(*) AS rows
FROM invoices GROUP BY 2
UNION ALL
SELECT 'sale_items', coalesce(nullif(item_status, ''), 'Active'), count(*) FROM sale_items GROUP BY 2
UNION ALL
SELECT 'payments', coalesce(nullif(payment_status, ''), 'Active'), count(*) FROM payments GROUP BY 2
