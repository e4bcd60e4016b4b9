-- Cancelled tenant sales with their cancelled lines and payments as text.
WITH l AS (
  SELECT sale_id, business_id,
         string_agg(brand || ' ' || CASE WHEN coalesce(pattern_model, '') = '' THEN '' ELSE pattern_model || ' ' END
                    || size || ' (' || condition || ') x ' || CAST(quantity_sold AS VARCHAR)
                    || ' @ NGN ' || CAST(selling_price AS VARCHAR), '; ' ORDER BY id) AS items_sold,
         CAST(sum(line_total) AS DECIMAL(18,2)) AS lines_total,
         CAST(sum(line_profit) AS DECIMAL(18,2)) AS lines_profit
  FROM sale_items WHERE item_status = 'Cancelled'
  GROUP BY sale_id, business_id
), p AS (
  SELECT sale_id, business_id,
         string_agg(payment_method || ' NGN ' || CAST(amount_paid AS VARCHAR), '; ' ORDER BY id) AS methods_text,
         string_agg(strftime(payment_date, '%Y-%m-%d') || ' | ' || payment_method || ' | NGN '
                    || CAST(amount_paid AS VARCHAR), '; ' ORDER BY id) AS history_text
  FROM payments WHERE payment_status = 'Cancelled'
  GROUP BY sale_id, business_id
)
SELECT i.business_id, i.id AS sale_id, i.invoice_number, i.sale_date,
       coalesce(i.customer_type, 'Walk-in Customer') AS customer_type,
       coalesce(i.customer_name, 'Walk-in Customer') AS customer_name,
       coalesce(i.phone, '') AS phone, coalesce(i.address, '') AS address, l.items_sold,
       CAST(coalesce(i.total_amount, l.lines_total, 0) AS DECIMAL(18,2)) AS total_amount,
       CAST(coalesce(i.amount_paid, 0) AS DECIMAL(18,2)) AS amount_paid,
       CAST(coalesce(i.balance, 0) AS DECIMAL(18,2)) AS outstanding_balance,
       CAST(coalesce(i.total_profit, l.lines_profit, 0) AS DECIMAL(18,2)) AS profit,
       coalesce(i.payment_status, '') AS payment_status, i.promised_payment_date,
       coalesce(p.methods_text, i.payment_method, '') AS payment_methods_used,
       coalesce(p.history_text, '') AS payment_history_summary,
       'Cancelled' AS sale_status, coalesce(i.cancellation_reason, '') AS cancellation_reason, i.cancelled_at
FROM invoices i
LEFT JOIN l ON l.sale_id = i.id AND l.business_id = i.business_id
LEFT JOIN p ON p.sale_id = i.id AND p.business_id = i.business_id
WHERE i.business_id IS NOT NULL AND i.sale_status = 'Cancelled'
