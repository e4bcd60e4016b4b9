-- One platform-wide row.
SELECT (SELECT count(*) FROM businesses) AS businesses,
       (SELECT count(*) FROM businesses WHERE coalesce(nullif(status, ''), 'active') = 'active') AS active_businesses,
       (SELECT count(*) FROM businesses WHERE status = 'suspended') AS suspended_businesses,
       (SELECT count(*) FROM users) AS users,
       (SELECT count(*) FROM stock WHERE business_id IS NOT NULL) AS stock_records,
       count(*) AS sales_count,
       CAST(coalesce(sum(coalesce(total_amount, 0)), 0) AS DECIMAL(18,2)) AS sales_value,
       CAST(coalesce(sum(coalesce(balance, 0)), 0) AS DECIMAL(18,2)) AS outstanding_balance
FROM invoices WHERE business_id IS NOT NULL AND coalesce(nullif(sale_status, ''), 'Active') = 'Active'
