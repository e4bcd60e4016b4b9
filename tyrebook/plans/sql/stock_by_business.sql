-- Lots, units and lots at or under the stored threshold (only NULL or no row -> 5).
WITH s AS (
  SELECT business_id, arg_min(low_stock_alert_level, id) AS lvl
  FROM business_settings WHERE business_id IS NOT NULL GROUP BY business_id
)
SELECT st.business_id, count(*) AS inventory_items, CAST(sum(st.quantity) AS BIGINT) AS units_in_stock,
       CAST(count(*) FILTER (WHERE st.quantity <= coalesce(s.lvl, 5)) AS BIGINT) AS low_stock_items
FROM stock st LEFT JOIN s USING (business_id)
WHERE st.business_id IS NOT NULL
GROUP BY st.business_id
