-- The newest twenty active sales of each tenant.
SELECT business_id, rank, sale_id, invoice_number, sale_date, total_amount, outstanding_balance, payment_status
FROM (
  SELECT i.business_id,
         row_number() OVER (PARTITION BY i.business_id ORDER BY i.sale_date DESC, i.id DESC) AS rank,
         i.id AS sale_id, i.invoice_number, i.sale_date,
         CAST(coalesce(i.total_amount, l.t, 0) AS DECIMAL(18,2)) AS total_amount,
         CAST(coalesce(i.balance, 0) AS DECIMAL(18,2)) AS outstanding_balance,
         coalesce(i.payment_status, '') AS payment_status
  FROM invoices i
  LEFT JOIN (SELECT sale_id, business_id, sum(line_total) AS t FROM sale_items
             WHERE coalesce(nullif(item_status, ''), 'Active') = 'Active' GROUP BY ALL) l
    ON l.sale_id = i.id AND l.business_id = i.business_id
  WHERE i.business_id IS NOT NULL AND coalesce(nullif(i.sale_status, ''), 'Active') = 'Active'
) WHERE rank <= 20
