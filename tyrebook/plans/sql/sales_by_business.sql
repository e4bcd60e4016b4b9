-- Count, value and balance of active sales per tenant.
SELECT business_id, count(*) AS sales_recorded,
       CAST(sum(coalesce(total_amount, 0)) AS DECIMAL(18,2)) AS total_sales_value,
       CAST(sum(coalesce(balance, 0)) AS DECIMAL(18,2)) AS outstanding_balance
FROM invoices WHERE business_id IS NOT NULL AND coalesce(nullif(sale_status, ''), 'Active') = 'Active'
GROUP BY business_id
