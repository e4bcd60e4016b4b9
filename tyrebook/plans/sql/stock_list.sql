-- Every tenant lot, sold-out ones included; NULL pattern reads ''.
SELECT business_id, id, size, brand, coalesce(pattern_model, '') AS pattern_model, condition,
       quantity, buying_price, selling_price, supplier, date_added
FROM stock WHERE business_id IS NOT NULL
