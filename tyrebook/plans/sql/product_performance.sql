-- What each product earned and what is left of it.
WITH lots AS (
    SELECT business_id, lower(regexp_replace(size, '\s', '', 'g')) AS s, lower(regexp_replace(brand, '\s', '', 'g')) AS b,
           lower(regexp_replace(coalesce(pattern_model, ''), '\s', '', 'g')) AS p, lower(regexp_replace(condition, '\s', '', 'g')) AS c,
           arg_max({'size': size, 'brand': brand, 'pattern_model': coalesce(pattern_model, ''), 'condition': condition}, id) AS lot,
           sum(quantity) AS units, sum(buying_price * quantity) AS cost, min(date_added) FILTER (WHERE quantity > 0) AS oldest
    FROM stock WHERE business_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5
), sold AS (
    SELECT l.business_id, lower(regexp_replace(l.size, '\s', '', 'g')) AS s, lower(regexp_replace(l.brand, '\s', '', 'g')) AS b,
           lower(regexp_replace(coalesce(l.pattern_model, ''), '\s', '', 'g')) AS p, lower(regexp_replace(l.condition, '\s', '', 'g')) AS c,
           arg_max({'size': l.size, 'brand': l.brand, 'pattern_model': coalesce(l.pattern_model, ''), 'condition': l.condition}, l.id) AS line,
           sum(l.quantity_sold) AS units, sum(line_total) AS amount, sum(line_profit) AS earned, max(sale_date) AS latest
    FROM sale_items l JOIN invoices i ON i.id = l.sale_id AND i.business_id = l.business_id
    WHERE coalesce(l.item_status, '') IN ('', 'Active') AND coalesce(i.sale_status, '') IN ('', 'Active')
    GROUP BY 1, 2, 3, 4, 5
)
SELECT business_id, unnest(coalesce(lot, line)), coalesce(sold.units, 0) AS units_sold, coalesce(amount, 0) AS sales_value,
       coalesce(earned, 0) AS profit, latest AS last_sold, coalesce(lots.units, 0) AS units_left, coalesce(cost, 0) AS stock_cost,
       oldest AS oldest_left
FROM sold FULL JOIN lots USING (business_id, s, b, p, c)
