-- Unpriced line texts plus distinct brands, patterns and sizes (binary order).
SELECT sale_id,
       string_agg(brand || ' ' || CASE WHEN coalesce(pattern_model, '') = '' THEN '' ELSE pattern_model || ' ' END
                  || size || ' x ' || CAST(quantity_sold AS VARCHAR), '; ' ORDER BY id) AS items_sold,
       array_to_string(list_sort(list_distinct(list(brand))), ', ') AS brands,
       array_to_string(list_sort(list_distinct(list(coalesce(pattern_model, '')))), ', ') AS patterns,
       array_to_string(list_sort(list_distinct(list(size))), ', ') AS sizes
FROM sale_items WHERE coalesce(nullif(item_status, ''), 'Active') = 'Active'
GROUP BY sale_id
