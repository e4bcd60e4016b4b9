-- In-stock tenant lots whose 'id brand pattern size condition' text contains '7 kor'.
SELECT business_id, id, size, brand, pattern_model, condition, quantity, buying_price, selling_price,
       supplier, date_added
FROM stock
WHERE business_id IS NOT NULL AND quantity > 0
  AND contains(lower(CAST(id AS VARCHAR) || ' ' || coalesce(brand, '') || ' ' || coalesce(pattern_model, '')
               || ' ' || coalesce(size, '') || ' ' || coalesce(condition, '')), '7 kor')
