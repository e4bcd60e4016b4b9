-- Paid, balance, overpayment, status and method summary of every active invoice.
WITH m AS (
  SELECT sale_id, payment_method, sum(amount_paid) AS amount, min(id) AS first_id
  FROM payments p WHERE coalesce(nullif(payment_status, ''), 'Active') = 'Active'
    AND EXISTS (SELECT 1 FROM invoices i WHERE i.id = p.sale_id AND i.business_id IS NOT DISTINCT FROM p.business_id)
  GROUP BY sale_id, payment_method
), s AS (
  SELECT sale_id, CAST(sum(amount) AS DECIMAL(18,2)) AS paid,
         string_agg(payment_method || ' ₦' || format('{:,}', CAST(round_even(amount, 0) AS BIGINT)), '; '
                    ORDER BY first_id) AS summary
  FROM m GROUP BY sale_id
), j AS (
  SELECT i.id AS sale_id, i.business_id, CAST(coalesce(i.total_amount, 0) AS DECIMAL(18,2)) AS total,
         coalesce(s.paid, CAST(0 AS DECIMAL(18,2))) AS paid, coalesce(s.summary, '') AS summary
  FROM invoices i LEFT JOIN s ON s.sale_id = i.id
  WHERE coalesce(nullif(i.sale_status, ''), 'Active') = 'Active'
)
SELECT sale_id, business_id, paid AS amount_paid,
       CAST(greatest(total - paid, 0) AS DECIMAL(18,2)) AS balance,
       CAST(CASE WHEN total > 0 THEN greatest(paid - total, 0) ELSE 0 END AS DECIMAL(18,2)) AS overpayment,
       CASE WHEN paid >= total AND total > 0 THEN 'Paid' WHEN paid > 0 THEN 'Part Payment' ELSE 'Unpaid' END
         AS payment_status,
       summary AS payment_method
FROM j
