-- Rows each default-status rule changes.
SELECT 'businesses' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE coalesce(status, '') = '') AS rows_changed FROM businesses
UNION ALL SELECT 'invoices', 'sale_status', count(*) FILTER (WHERE coalesce(sale_status, '') = '') FROM invoices
UNION ALL SELECT 'sale_items', 'item_status', count(*) FILTER (WHERE coalesce(item_status, '') = '') FROM sale_items
UNION ALL SELECT 'payments', 'payment_status', count(*) FILTER (WHERE coalesce(payment_status, '') = '') FROM payments
UNION ALL SELECT 'business_settings', 'business_id', count(*) FILTER (WHERE business_id IS NULL) FROM business_settings
