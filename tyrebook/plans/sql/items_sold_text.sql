-- Priced line texts in line id order, with counts and sums.
SELECT sale_id,
       string_agg(brand || ' ' || CASE WHEN coalesce(pattern_model, '') = '' THEN '' ELSE pattern_model || ' ' END
                  || size || ' (' || condition || ') x ' || CAST(quantity_sold AS VARCHAR)
                  || ' @ NGN ' || CAST(CAST(selling_price AS DECIMAL(18,2)) AS VARCHAR), '; ' ORDER BY id) AS items_sold,
       count(*) AS line_count,
       CAST(sum(line_total) AS DECIMAL(18,2)) AS lines_total,
       CAST(sum(line_profit) AS DECIMAL(18,2)) AS lines_profit
FROM sale_items WHERE coalesce(nullif(item_status, ''), 'Active') = 'Active'
GROUP BY sale_id
