-- Active tenant invoices that still owe money, with the goods sold.
WITH f AS (
  SELECT sale_id, business_id,
         string_agg(brand || ' ' || CASE WHEN coalesce(pattern_model, '') = '' THEN '' ELSE pattern_model || ' ' END
                    || size || ' x ' || CAST(quantity_sold AS VARCHAR), '; ' ORDER BY id) AS items_sold,
         array_to_string(list_sort(list_distinct(list(brand))), ', ') AS brands,
         array_to_string(list_sort(list_distinct(list(coalesce(pattern_model, '')))), ', ') AS patterns,
         array_to_string(list_sort(list_distinct(list(size))), ', ') AS sizes
  FROM sale_items WHERE coalesce(nullif(item_status, ''), 'Active') = 'Active'
  GROUP BY sale_id, business_id
)
SELECT i.business_id, i.id AS sale_id, i.invoice_number, i.sale_date,
       coalesce(i.customer_type, 'Walk-in Customer') AS customer_type,
       coalesce(i.customer_name, 'Walk-in Customer') AS customer_name, coalesce(i.phone, '') AS phone,
       coalesce(i.total_amount, 0) AS total_amount, coalesce(i.amount_paid, 0) AS amount_paid,
       i.balance AS outstanding_balance, i.promised_payment_date,
       coalesce(i.payment_status, '') AS payment_status, coalesce(i.follow_up_note, '') AS follow_up_note,
       coalesce(f.items_sold, '') AS items_sold, coalesce(f.brands, '') AS brands,
       coalesce(f.patterns, '') AS patterns, coalesce(f.sizes, '') AS sizes
FROM invoices i LEFT JOIN f ON f.sale_id = i.id AND f.business_id = i.business_id
WHERE i.business_id IS NOT NULL AND coalesce(nullif(i.sale_status, ''), 'Active') = 'Active'
  AND coalesce(i.balance, 0) > 0
