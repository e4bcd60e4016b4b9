-- Active payments summed per method, listed by first payment id, as whole naira.
WITH m AS (
  SELECT sale_id, payment_method, sum(amount_paid) AS amount, min(id) AS first_id
  FROM payments WHERE coalesce(nullif(payment_status, ''), 'Active') = 'Active'
  GROUP BY sale_id, payment_method
), s AS (
  SELECT sale_id,
         string_agg(payment_method || ' ₦' || format('{:,}', CAST(round_even(amount, 0) AS BIGINT)), '; '
                    ORDER BY first_id) AS summary
  FROM m GROUP BY sale_id
)
SELECT i.id AS sale_id, i.business_id, coalesce(s.summary, '') AS summary
FROM invoices i LEFT JOIN s ON s.sale_id = i.id
