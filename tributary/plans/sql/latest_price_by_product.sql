-- Newest raw price row per product.
SELECT product_id, reference_price, _source_file, _source_file_modified_at
FROM prodman_prices
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _source_file_modified_at DESC NULLS LAST, reference_price DESC NULLS LAST, _source_file DESC NULLS LAST) = 1
