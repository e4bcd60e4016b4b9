-- Unit margin, cost and retail value of the units left, per tenant lot.
SELECT business_id, id,
       CAST(selling_price - buying_price AS DECIMAL(18,2)) AS unit_margin,
       CAST(buying_price * quantity AS DECIMAL(18,2)) AS total_cost,
       CAST(selling_price * quantity AS DECIMAL(18,2)) AS total_value
FROM stock WHERE business_id IS NOT NULL
