-- Units sold in the last 30 days against the units left, per product.
WITH lots AS (
    SELECT business_id, lower(regexp_replace(size, '\s', '', 'g')) AS s, lower(regexp_replace(brand, '\s', '', 'g')) AS b,
           lower(regexp_replace(coalesce(pattern_model, ''), '\s', '', 'g')) AS p, lower(regexp_replace(condition, '\s', '', 'g')) AS c,
           sum(quantity) AS units
    FROM stock WHERE business_id IS NOT NULL GROUP BY ALL
), sold AS (
    SELECT l.business_id, lower(regexp_replace(l.size, '\s', '', 'g')) AS s, lower(regexp_replace(l.brand, '\s', '', 'g')) AS b,
           lower(regexp_replace(coalesce(l.pattern_model, ''), '\s', '', 'g')) AS p, lower(regexp_replace(l.condition, '\s', '', 'g')) AS c,
           arg_max(l.size, l.id) AS size, arg_max(l.brand, l.id) AS brand, arg_max(coalesce(l.pattern_model, ''), l.id) AS pattern_model,
           arg_max(l.condition, l.id) AS condition, sum(l.quantity_sold) AS units
    FROM sale_items l JOIN invoices i ON i.id = l.sale_id AND i.business_id = l.business_id
    WHERE coalesce(l.item_status, '') IN ('', 'Active') AND coalesce(i.sale_status, '') IN ('', 'Active')
      AND i.sale_date BETWEEN DATE '2026-12-02' AND DATE '2026-12-31'
    GROUP BY 1, 2, 3, 4, 5
)
SELECT sold.business_id, size, brand, pattern_model, condition, sold.units AS units_sold, coalesce(lots.units, 0) AS units_left,
       greatest(sold.units - coalesce(lots.units, 0), 0) AS reorder_units
FROM sold LEFT JOIN lots USING (business_id, s, b, p, c)
