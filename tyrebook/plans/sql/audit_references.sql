-- References between tables: how many, how many name no row, how many another tenant's.
SELECT 'users' AS table_name, 'business_id' AS column_name, count(t.business_id) AS checked,
       count(t.business_id) FILTER (WHERE b.id IS NULL) AS missing, 0 AS other_tenant
FROM users t LEFT JOIN businesses b ON b.id = t.business_id
UNION ALL SELECT 'business_settings', 'business_id', count(t.business_id), count(t.business_id) FILTER (WHERE b.id IS NULL), 0
FROM business_settings t LEFT JOIN businesses b ON b.id = t.business_id
UNION ALL SELECT 'stock', 'business_id', count(t.business_id), count(t.business_id) FILTER (WHERE b.id IS NULL), 0
FROM stock t LEFT JOIN businesses b ON b.id = t.business_id
UNION ALL SELECT 'customers', 'business_id', count(t.business_id), count(t.business_id) FILTER (WHERE b.id IS NULL), 0
FROM customers t LEFT JOIN businesses b ON b.id = t.business_id
UNION ALL SELECT 'invoices', 'business_id', count(t.business_id), count(t.business_id) FILTER (WHERE b.id IS NULL), 0
FROM invoices t LEFT JOIN businesses b ON b.id = t.business_id
UNION ALL SELECT 'sale_items', 'business_id', count(t.business_id), count(t.business_id) FILTER (WHERE b.id IS NULL), 0
FROM sale_items t LEFT JOIN businesses b ON b.id = t.business_id
UNION ALL SELECT 'payments', 'business_id', count(t.business_id), count(t.business_id) FILTER (WHERE b.id IS NULL), 0
FROM payments t LEFT JOIN businesses b ON b.id = t.business_id
UNION ALL SELECT 'invoices', 'customer_id', count(t.customer_id), count(t.customer_id) FILTER (WHERE r.id IS NULL),
       count(t.customer_id) FILTER (WHERE r.id IS NOT NULL AND r.business_id IS DISTINCT FROM t.business_id)
FROM invoices t LEFT JOIN customers r ON r.id = t.customer_id
UNION ALL SELECT 'sale_items', 'sale_id', count(t.sale_id), count(t.sale_id) FILTER (WHERE r.id IS NULL),
       count(t.sale_id) FILTER (WHERE r.id IS NOT NULL AND r.business_id IS DISTINCT FROM t.business_id)
FROM sale_items t LEFT JOIN invoices r ON r.id = t.sale_id
UNION ALL SELECT 'sale_items', 'stock_id', count(t.stock_id), count(t.stock_id) FILTER (WHERE r.id IS NULL),
       count(t.stock_id) FILTER (WHERE r.id IS NOT NULL AND r.business_id IS DISTINCT FROM t.business_id)
FROM sale_items t LEFT JOIN stock r ON r.id = t.stock_id
UNION ALL SELECT 'payments', 'sale_id', count(t.sale_id), count(t.sale_id) FILTER (WHERE r.id IS NULL),
       count(t.sale_id) FILTER (WHERE r.id IS NOT NULL AND r.business_id IS DISTINCT FROM t.business_id)
FROM payments t LEFT JOIN invoices r ON r.id = t.sale_id
