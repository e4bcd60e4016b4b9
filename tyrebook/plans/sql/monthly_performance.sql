-- Sales and money collected per tenant and month.
WITH heads AS (
    SELECT * FROM invoices WHERE business_id IS NOT NULL AND coalesce(sale_status, '') IN ('', 'Active')
), months AS (
    SELECT business_id, date_trunc('month', sale_date)::DATE AS month, 1 AS sales, coalesce(total_quantity, quantity_sold, 0) AS units,
           coalesce(total_amount, 0) AS amount, coalesce(total_profit, profit, 0) AS profit, coalesce(balance, 0) AS balance, 0 AS collected
    FROM heads
    UNION ALL
    SELECT p.business_id, date_trunc('month', payment_date)::DATE, 0, 0, 0, 0, 0, p.amount_paid
    FROM payments p JOIN heads h ON h.id = p.sale_id AND h.business_id = p.business_id
    WHERE coalesce(p.payment_status, '') IN ('', 'Active')
)
SELECT business_id, month, sum(sales) AS sales_count, sum(units) AS units_sold, sum(amount) AS sales_value, sum(profit) AS profit,
       sum(balance) AS outstanding_balance, sum(collected) AS collected
FROM months GROUP BY ALL
