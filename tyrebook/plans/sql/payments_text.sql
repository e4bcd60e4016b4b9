-- Every active payment in id order, undated and dated.
SELECT sale_id,
       string_agg(payment_method || ' NGN ' || CAST(amount_paid AS VARCHAR), '; ' ORDER BY id) AS methods_text,
       string_agg(strftime(payment_date, '%Y-%m-%d') || ' | ' || payment_method || ' | NGN '
                  || CAST(amount_paid AS VARCHAR), '; ' ORDER BY id) AS history_text,
       count(*) AS payment_count
FROM payments WHERE coalesce(nullif(payment_status, ''), 'Active') = 'Active'
GROUP BY sale_id
