-- Outstanding balances per tenant by days past the promised date, as of 2026-12-31.
WITH o AS (
  SELECT business_id, balance,
         CASE WHEN promised_payment_date IS NULL THEN 'no promise'
              WHEN DATE '2026-12-31' - promised_payment_date <= 0 THEN 'not due'
              WHEN DATE '2026-12-31' - promised_payment_date <= 30 THEN '1-30'
              WHEN DATE '2026-12-31' - promised_payment_date <= 60 THEN '31-60'
              WHEN DATE '2026-12-31' - promised_payment_date <= 90 THEN '61-90'
              ELSE 'over 90' END AS bucket
  FROM invoices
  WHERE business_id IS NOT NULL AND coalesce(nullif(sale_status, ''), 'Active') = 'Active'
    AND coalesce(balance, 0) > 0
)
SELECT business_id, bucket, count(*) AS invoices, CAST(sum(balance) AS DECIMAL(18,2)) AS balance
FROM o GROUP BY business_id, bucket
