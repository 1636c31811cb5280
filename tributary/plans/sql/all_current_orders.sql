-- Both channels' current orders, labelled with their channel.
WITH sap_acc AS (
    SELECT * FROM sap_orders WHERE NOT (order_id IS NULL OR TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL OR TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) <= 0 OR amount IS NULL OR amount <= 0)
),
sap_cur AS (
    SELECT order_id, customer_id, product_id,
           CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS order_date,
           TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS quantity,
           amount, status, shipping_region, _source_file, _source_file_modified_at,
           CAST(now() AS TIMESTAMP) AS _ingested_at, CAST(now() AS TIMESTAMP) AS _updated_at
    FROM sap_acc
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _source_file_modified_at DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST, quantity DESC NULLS LAST, amount DESC NULLS LAST, status DESC NULLS LAST, shipping_region DESC NULLS LAST, _source_file DESC NULLS LAST) = 1
),
web_acc AS (
    SELECT * FROM webshop_orders WHERE NOT (order_id IS NULL OR TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL OR TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) <= 0 OR amount IS NULL OR amount <= 0)
),
web_cur AS (
    SELECT order_id, customer_id, product_id,
           CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS order_date,
           TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS quantity,
           amount, status, shipping_region, _source_file, _source_file_modified_at,
           CAST(now() AS TIMESTAMP) AS _ingested_at, CAST(now() AS TIMESTAMP) AS _updated_at
    FROM web_acc
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _source_file_modified_at DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST, quantity DESC NULLS LAST, amount DESC NULLS LAST, status DESC NULLS LAST, shipping_region DESC NULLS LAST, _source_file DESC NULLS LAST) = 1
),
all_current AS (
    SELECT 'sap' AS order_source, * FROM sap_cur
    UNION ALL
    SELECT 'webshop' AS order_source, * FROM web_cur
)
SELECT * FROM all_current
