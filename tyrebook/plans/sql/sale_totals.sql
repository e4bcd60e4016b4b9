-- Per invoice, sums over its active lines.
SELECT sale_id, CAST(sum(quantity_sold) AS BIGINT) AS total_quantity,
       CAST(sum(line_total) AS DECIMAL(18,2)) AS total_amount,
       CAST(sum(line_cost) AS DECIMAL(18,2)) AS total_cost,
       CAST(sum(line_total) - sum(line_cost) AS DECIMAL(18,2)) AS total_profit
FROM sale_items WHERE coalesce(nullif(item_status, ''), 'Active') = 'Active'
GROUP BY sale_id
