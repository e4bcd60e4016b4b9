-- Running total paid and remaining balance after each active payment, in date order.
SELECT p.sale_id, p.id AS payment_id, p.payment_date, p.payment_method, p.amount_paid,
       coalesce(p.payment_note, '') AS payment_note,
       CAST(sum(p.amount_paid) OVER w AS DECIMAL(18,2)) AS running_total_paid,
       CAST(greatest(coalesce(i.total_amount, 0) - sum(p.amount_paid) OVER w, 0) AS DECIMAL(18,2)) AS remaining_balance
FROM payments p JOIN invoices i ON i.id = p.sale_id AND i.business_id = p.business_id
WHERE i.business_id IS NOT NULL AND coalesce(nullif(p.payment_status, ''), 'Active') = 'Active'
WINDOW w AS (PARTITION BY p.sale_id ORDER BY p.payment_date, p.id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
