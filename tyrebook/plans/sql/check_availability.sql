-- Units requested per (request, lot) against what the lot holds now.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM sale_requests ORDER BY request_id),
l AS (SELECT request_id, business_id, unnest(lines, recursive := true) FROM r),
d AS (SELECT request_id, business_id, stock_id, CAST(sum(quantity_sold) AS BIGINT) AS requested
      FROM l GROUP BY ALL)
SELECT d.request_id, d.business_id, d.stock_id, d.requested, s.quantity AS available,
       CASE WHEN s.id IS NULL THEN 'missing' WHEN d.requested > s.quantity THEN 'short' ELSE 'ok' END AS status
FROM d LEFT JOIN stock s ON s.id = d.stock_id AND s.business_id = d.business_id
