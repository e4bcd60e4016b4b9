-- Invoices promised on or after 2026-06-01.
SELECT id AS sale_id, business_id, promised_payment_date
FROM invoices WHERE promised_payment_date >= DATE '2026-06-01'
