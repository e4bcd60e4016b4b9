-- Units received, sold, returned and removed per lot against what is left.
WITH log AS (
    SELECT business_id, stock_id,
           sum(units) FILTER (WHERE movement = 'received') AS received,
           sum(units) FILTER (WHERE movement = 'removed') AS removed,
           min(logged_at) FILTER (WHERE movement = 'removed') AS removed_at
    FROM (SELECT DISTINCT * FROM stock_log) WHERE business_id IS NOT NULL GROUP BY ALL
), lines AS (
    SELECT l.business_id, l.stock_id, sum(l.quantity_sold) AS sold,
           sum(l.quantity_sold) FILTER (WHERE l.item_status = 'Cancelled'
               AND NOT coalesce(i.cancelled_at >= log.removed_at, false)) AS returned
    FROM sale_items l
    LEFT JOIN invoices i ON i.id = l.sale_id AND i.business_id = l.business_id
    LEFT JOIN log ON log.business_id = l.business_id AND log.stock_id = l.stock_id
    WHERE l.business_id IS NOT NULL GROUP BY ALL
), lots AS (
    SELECT business_id, id AS stock_id FROM stock WHERE business_id IS NOT NULL
    UNION SELECT business_id, stock_id FROM log UNION SELECT business_id, stock_id FROM lines
), sums AS (
    SELECT lots.business_id, lots.stock_id, coalesce(received, 0) AS received, coalesce(sold, 0) AS sold,
           coalesce(returned, 0) AS returned, coalesce(removed, 0) AS removed, s.quantity AS quantity_left
    FROM lots LEFT JOIN log USING (business_id, stock_id) LEFT JOIN lines USING (business_id, stock_id)
    LEFT JOIN stock s ON s.id = lots.stock_id AND s.business_id = lots.business_id
)
SELECT business_id, stock_id, received, sold, returned, removed,
       received - sold + returned - removed AS expected_left, quantity_left,
       coalesce(quantity_left, 0) - (received - sold + returned - removed) AS difference
FROM sums
