-- Tenant lots still in stock, as stored.
SELECT business_id, id, size, brand, pattern_model, condition, quantity, buying_price,
       selling_price, supplier, date_added
FROM stock WHERE business_id IS NOT NULL AND quantity > 0
