-- Lots at or below the tenant's working threshold (NULL or 0 -> 5, negative -> 1, none -> 5).
WITH s AS (
  SELECT business_id, arg_min(low_stock_alert_level, id) AS lvl, true AS has
  FROM business_settings WHERE business_id IS NOT NULL GROUP BY business_id
), t AS (
  SELECT business_id, CASE WHEN lvl IS NULL OR lvl = 0 THEN 5 WHEN lvl < 0 THEN 1 ELSE lvl END AS th
  FROM s
)
SELECT st.business_id, st.id, st.size, st.brand, st.pattern_model, st.condition,
       st.quantity AS quantity_left, st.buying_price, st.selling_price,
       CAST(st.quantity * st.selling_price AS DECIMAL(18,2)) AS total_stock_value, st.date_added
FROM stock st LEFT JOIN t USING (business_id)
WHERE st.business_id IS NOT NULL AND st.quantity <= coalesce(t.th, 5)
