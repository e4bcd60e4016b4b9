-- Active payments on active tenant invoices.
SELECT p.business_id, p.id AS payment_id, p.sale_id, coalesce(i.invoice_number, '') AS invoice_number,
       coalesce(i.customer_name, 'Walk-in Customer') AS customer_name, coalesce(i.phone, '') AS phone,
       p.payment_date, p.payment_method, p.amount_paid, coalesce(p.payment_note, '') AS payment_note
FROM payments p JOIN invoices i ON i.id = p.sale_id AND i.business_id = p.business_id
WHERE i.business_id IS NOT NULL AND coalesce(nullif(p.payment_status, ''), 'Active') = 'Active'
  AND coalesce(nullif(i.sale_status, ''), 'Active') = 'Active'
