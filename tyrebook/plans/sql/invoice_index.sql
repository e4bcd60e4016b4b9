-- Active tenant invoices: id, number and customer name.
SELECT business_id, id AS sale_id, invoice_number, coalesce(customer_name, 'Walk-in Customer') AS customer_name
FROM invoices WHERE business_id IS NOT NULL AND coalesce(nullif(sale_status, ''), 'Active') = 'Active'
