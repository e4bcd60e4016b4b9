-- Requested lines priced from their lot; the default price is the lot's, rounded half to even.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM sale_requests ORDER BY request_id),
l AS (SELECT request_id, business_id, unnest(lines, recursive := true) FROM r),
p AS (
  SELECT l.request_id, l.line_no, l.business_id, l.stock_id, s.size, s.brand, s.pattern_model, s.condition,
         l.quantity_sold, CAST(coalesce(l.selling_price, round_even(s.selling_price, 0)) AS DECIMAL(18,2)) AS price,
         s.buying_price
  FROM l JOIN stock s ON s.id = l.stock_id AND s.business_id = l.business_id
)
SELECT request_id, line_no, business_id, stock_id, size, brand, pattern_model, condition, quantity_sold,
       price AS selling_price, buying_price,
       CAST(price * quantity_sold AS DECIMAL(18,2)) AS line_total,
       CAST(buying_price * quantity_sold AS DECIMAL(18,2)) AS line_cost,
       CAST(price * quantity_sold - buying_price * quantity_sold AS DECIMAL(18,2)) AS line_profit
FROM p
