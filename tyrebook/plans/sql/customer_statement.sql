-- Invoices and payments of regular customers with the running balance.
WITH sales AS (
    SELECT i.business_id, i.customer_id, c.name AS customer_name, i.id AS sale_id, i.invoice_number, i.sale_date,
           coalesce(i.total_amount, 0) AS total
    FROM invoices i JOIN customers c ON c.id = i.customer_id AND c.business_id = i.business_id
    WHERE c.customer_type = 'Regular Customer' AND coalesce(i.sale_status, '') IN ('', 'Active')
), entries AS (
    SELECT business_id, customer_id, customer_name, sale_date AS entry_date, 'invoice' AS entry_type, sale_id,
           invoice_number, NULL::BIGINT AS payment_id, total AS charged, 0 AS paid FROM sales
    UNION ALL
    SELECT s.business_id, customer_id, customer_name, payment_date, 'payment', s.sale_id, invoice_number, p.id, 0, p.amount_paid
    FROM sales s JOIN payments p ON p.sale_id = s.sale_id AND p.business_id = s.business_id
    WHERE coalesce(p.payment_status, '') IN ('', 'Active')
)
SELECT business_id, customer_id, customer_name, row_number() OVER w AS position, entry_date, entry_type, sale_id,
       invoice_number, payment_id, charged, paid, sum(charged - paid) OVER w AS running_balance
FROM entries
WINDOW w AS (PARTITION BY customer_id ORDER BY entry_date, entry_type, coalesce(payment_id, sale_id) ROWS UNBOUNDED PRECEDING)
