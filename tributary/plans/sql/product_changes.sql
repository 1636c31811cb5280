-- Full-width product change log over master data and prices.
WITH mdm_ev AS (
    SELECT * FROM mdm_products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, _source_file_modified_at
                               ORDER BY product_name DESC NULLS LAST, category DESC NULLS LAST, subcategory DESC NULLS LAST, updated_at DESC NULLS LAST) = 1
),
price_ev AS (
    SELECT * FROM prodman_prices WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, _source_file_modified_at ORDER BY reference_price DESC NULLS LAST) = 1
),
mdm_latest AS (
    SELECT * FROM mdm_products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id
                               ORDER BY _source_file_modified_at DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST, subcategory DESC NULLS LAST, updated_at DESC NULLS LAST) = 1
),
price_latest AS (
    SELECT * FROM prodman_prices WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _source_file_modified_at DESC NULLS LAST, reference_price DESC NULLS LAST) = 1
),
pchanges AS (
    SELECT e.product_id, e.product_name, e.category, e.subcategory, p.reference_price,
           e._source_file_modified_at, 'mdm_products' AS _driving_table
    FROM mdm_ev e LEFT JOIN price_latest p ON p.product_id = e.product_id
    UNION ALL
    SELECT e.product_id, m.product_name, m.category, m.subcategory, e.reference_price,
           e._source_file_modified_at, 'prodman_prices' AS _driving_table
    FROM price_ev e LEFT JOIN mdm_latest m ON m.product_id = e.product_id
)
SELECT product_id, product_name, category, subcategory, reference_price, _source_file_modified_at,
       CAST(now() AS TIMESTAMP) AS _ingested_at, _driving_table, CAST(now() AS TIMESTAMP) AS _updated_at
FROM pchanges
