-- Each business's settings with defaults applied.
WITH s AS (
  SELECT business_id, arg_min(business_name, id) AS n, arg_min(business_phone, id) AS p,
         arg_min(business_address, id) AS a, arg_min(low_stock_alert_level, id) AS lvl,
         arg_min(receipt_footer, id) AS f, true AS has
  FROM business_settings WHERE business_id IS NOT NULL GROUP BY business_id
)
SELECT b.id AS business_id,
       coalesce(nullif(s.n, ''), 'Tyre Business') AS business_name,
       coalesce(nullif(s.p, ''), '') AS business_phone,
       coalesce(nullif(s.a, ''), '') AS business_address,
       CASE WHEN s.has THEN coalesce(nullif(b.country, ''), '') ELSE '' END AS country,
       CAST(CASE WHEN s.lvl IS NULL OR s.lvl = 0 THEN 5 WHEN s.lvl < 0 THEN 1 ELSE s.lvl END AS BIGINT)
         AS low_stock_alert_level,
       coalesce(nullif(s.f, ''), 'Thank you for your business.') AS receipt_footer
FROM businesses b LEFT JOIN s ON s.business_id = b.id
