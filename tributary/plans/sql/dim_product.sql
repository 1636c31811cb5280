-- Versioned product dimension tracking the reference price.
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
),
prod_ev AS (
    SELECT * FROM pchanges
    QUALIFY row_number() OVER (PARTITION BY product_id, _source_file_modified_at ORDER BY product_name DESC NULLS LAST, category DESC NULLS LAST, subcategory DESC NULLS LAST, reference_price DESC NULLS LAST, _driving_table DESC NULLS LAST) = 1
),
prod_flag AS (
    SELECT *, CASE WHEN row_number() OVER w = 1 OR NOT (reference_price IS NOT DISTINCT FROM lag(reference_price) OVER w) THEN 1 ELSE 0 END AS opens
    FROM prod_ev WINDOW w AS (PARTITION BY product_id ORDER BY _source_file_modified_at)
),
prod_num AS (
    SELECT *, sum(opens) OVER (PARTITION BY product_id ORDER BY _source_file_modified_at ROWS UNBOUNDED PRECEDING) AS version
    FROM prod_flag
),
prod_last AS (
    SELECT *, CASE WHEN version = 1 THEN TIMESTAMP '1900-01-01 00:00:00'
                   ELSE min(_source_file_modified_at) OVER (PARTITION BY product_id, version) END AS __START_AT
    FROM prod_num
    QUALIFY row_number() OVER (PARTITION BY product_id, version ORDER BY _source_file_modified_at DESC) = 1
),
prod_dim AS (
    SELECT *, lead(__START_AT) OVER (PARTITION BY product_id ORDER BY __START_AT) AS __END_AT,
           CAST(('0x' || substr(sha256(product_id || ':' || CAST(epoch_us(__START_AT) AS VARCHAR)), 1, 15)) AS BIGINT) AS skey
    FROM prod_last
)
SELECT skey AS product_key, product_id, product_name, category, subcategory, reference_price, __START_AT, __END_AT,
       _source_file_modified_at, CAST(now() AS TIMESTAMP) AS _ingested_at, CAST(now() AS TIMESTAMP) AS _updated_at
FROM prod_dim
