-- Every business with contacts, status, stock and sales figures and last activity.
WITH s AS (
  SELECT business_id, arg_min(low_stock_alert_level, id) AS lvl
  FROM business_settings WHERE business_id IS NOT NULL GROUP BY business_id
), st AS (
  SELECT k.business_id, count(*) AS items, CAST(sum(k.quantity) AS BIGINT) AS units,
         count(*) FILTER (WHERE k.quantity <= coalesce(s.lvl, 5)) AS low
  FROM stock k LEFT JOIN s USING (business_id) WHERE k.business_id IS NOT NULL GROUP BY k.business_id
), sa AS (
  SELECT business_id, count(*) AS n, CAST(sum(coalesce(total_amount, 0)) AS DECIMAL(18,2)) AS val,
         CAST(sum(coalesce(balance, 0)) AS DECIMAL(18,2)) AS bal
  FROM invoices WHERE business_id IS NOT NULL AND coalesce(nullif(sale_status, ''), 'Active') = 'Active'
  GROUP BY business_id
), la AS (
  SELECT business_id, max(t) AS t FROM (
    SELECT business_id, strftime(created_at, '%Y-%m-%dT%H:%M:%S') AS t FROM invoices
    UNION ALL SELECT business_id, strftime(created_at, '%Y-%m-%dT%H:%M:%S') FROM payments
    UNION ALL SELECT business_id, strftime(date_added, '%Y-%m-%d') FROM stock
  ) WHERE business_id IS NOT NULL AND t IS NOT NULL GROUP BY business_id
)
SELECT b.id AS business_id, b.business_name, b.owner_full_name AS owner_name, b.email, b.phone,
       coalesce(b.country, '') AS country, b.created_at AS date_registered,
       coalesce(nullif(b.status, ''), 'active') AS status,
       coalesce(st.items, 0) AS inventory_items, coalesce(st.units, 0) AS units_in_stock,
       coalesce(st.low, 0) AS low_stock_items, coalesce(sa.n, 0) AS sales_recorded,
       coalesce(sa.val, 0) AS total_sales_value, coalesce(sa.bal, 0) AS outstanding_balance,
       coalesce(la.t, '') AS last_activity
FROM businesses b LEFT JOIN st ON st.business_id = b.id LEFT JOIN sa ON sa.business_id = b.id
LEFT JOIN la ON la.business_id = b.id
