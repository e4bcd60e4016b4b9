-- Rows and largest id of each table restricted to business 1.
SELECT 'businesses' AS table_name, count(*) AS rows, max(id) AS max_id FROM businesses WHERE id = 1
UNION ALL SELECT 'users', count(*), max(id) FROM users WHERE business_id = 1
UNION ALL SELECT 'business_settings', count(*), max(id) FROM business_settings WHERE business_id = 1
UNION ALL SELECT 'stock', count(*), max(id) FROM stock WHERE business_id = 1
UNION ALL SELECT 'customers', count(*), max(id) FROM customers WHERE business_id = 1
UNION ALL SELECT 'invoices', count(*), max(id) FROM invoices WHERE business_id = 1
UNION ALL SELECT 'sale_items', count(*), max(id) FROM sale_items WHERE business_id = 1
UNION ALL SELECT 'payments', count(*), max(id) FROM payments WHERE business_id = 1
