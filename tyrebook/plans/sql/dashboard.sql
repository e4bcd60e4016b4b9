-- Per business: stock units, low-stock lots and active sales figures.
WITH s AS (
  SELECT business_id, arg_min(low_stock_alert_level, id) AS lvl
  FROM business_settings WHERE business_id IS NOT NULL GROUP BY business_id
), th AS (
  SELECT business_id, CASE WHEN lvl IS NULL OR lvl = 0 THEN 5 WHEN lvl < 0 THEN 1 ELSE lvl END AS th FROM s
), st AS (
  SELECT k.business_id, CAST(sum(k.quantity) AS BIGINT) AS units,
         CAST(count(*) FILTER (WHERE k.quantity <= coalesce(th.th, 5)) AS BIGINT) AS low
  FROM stock k LEFT JOIN th USING (business_id) WHERE k.business_id IS NOT NULL GROUP BY k.business_id
), sa AS (
  SELECT business_id, CAST(sum(coalesce(total_quantity, quantity_sold, 0)) AS BIGINT) AS sold,
         CAST(sum(coalesce(total_amount, 0)) AS DECIMAL(18,2)) AS val,
         CAST(sum(coalesce(total_profit, profit, 0)) AS DECIMAL(18,2)) AS prof,
         CAST(sum(coalesce(balance, 0)) AS DECIMAL(18,2)) AS bal
  FROM invoices WHERE business_id IS NOT NULL AND coalesce(nullif(sale_status, ''), 'Active') = 'Active'
  GROUP BY business_id
)
SELECT b.id AS business_id, coalesce(st.units, 0) AS units_in_stock, coalesce(sa.sold, 0) AS units_sold,
       coalesce(sa.val, 0) AS total_sales_value, coalesce(sa.prof, 0) AS total_profit,
       coalesce(sa.bal, 0) AS outstanding_balance, coalesce(st.low, 0) AS low_stock_items
FROM businesses b LEFT JOIN st ON st.business_id = b.id LEFT JOIN sa ON sa.business_id = b.id
