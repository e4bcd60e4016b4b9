-- Tenant lots whose size contains '215/45' and brand contains 'kor' (ignoring case), condition New.
SELECT business_id, id, size, brand, coalesce(pattern_model, '') AS pattern_model, condition, quantity,
       buying_price, selling_price, supplier, date_added
FROM stock
WHERE business_id IS NOT NULL AND lower(size) LIKE '%215/45%' ESCAPE '\' AND lower(brand) LIKE '%kor%' ESCAPE '\'
  AND condition = 'New'
