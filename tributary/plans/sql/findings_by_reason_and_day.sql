-- Findings per feed, delivery day (UTC), severity and reason.
WITH evaluated AS (
    SELECT 'sap_orders' AS feed, CAST(_source_file_modified_at AS DATE) AS delivery_day,
           CASE WHEN order_id IS NULL THEN 'missing_order_id'
                 WHEN TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL THEN 'missing_or_invalid_quantity'
                 WHEN TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) <= 0 THEN 'non_positive_quantity'
                 WHEN amount IS NULL THEN 'missing_or_invalid_amount'
                 WHEN amount <= 0 THEN 'non_positive_amount' END AS rej,
           CASE WHEN status NOT IN ('pending', 'completed', 'cancelled', 'refunded') THEN 'unknown_status' END AS warn
    FROM sap_orders
    UNION ALL
    SELECT 'webshop_orders' AS feed, CAST(_source_file_modified_at AS DATE) AS delivery_day,
           CASE WHEN order_id IS NULL THEN 'missing_order_id'
                 WHEN TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL THEN 'missing_or_invalid_quantity'
                 WHEN TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) <= 0 THEN 'non_positive_quantity'
                 WHEN amount IS NULL THEN 'missing_or_invalid_amount'
                 WHEN amount <= 0 THEN 'non_positive_amount' END AS rej,
           CASE WHEN status NOT IN ('pending', 'completed', 'cancelled', 'refunded') THEN 'unknown_status' END AS warn
    FROM webshop_orders
    UNION ALL
    SELECT 'crm_customers' AS feed, CAST(_source_file_modified_at AS DATE) AS delivery_day,
           CASE WHEN customer_id IS NULL THEN 'missing_customer_id'
                 WHEN (CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END) IS NULL THEN 'missing_or_invalid_updated_at'
                 WHEN region IS NULL OR region NOT IN ('AMER', 'EMEA', 'APAC') THEN 'invalid_region' END AS rej,
           NULL AS warn
    FROM crm_customers
    UNION ALL
    SELECT 'finance_credit_scores' AS feed, CAST(_source_file_modified_at AS DATE) AS delivery_day,
           CASE WHEN customer_id IS NULL THEN 'missing_customer_id'
                 WHEN (CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END) IS NULL THEN 'missing_or_invalid_updated_at' END AS rej,
           NULL AS warn
    FROM finance_credit_scores
    UNION ALL
    SELECT 'finance_abc_classes' AS feed, CAST(_source_file_modified_at AS DATE) AS delivery_day,
           CASE WHEN customer_id IS NULL THEN 'missing_customer_id'
                 WHEN (CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END) IS NULL THEN 'missing_or_invalid_updated_at' END AS rej,
           NULL AS warn
    FROM finance_abc_classes
    UNION ALL
    SELECT 'mdm_products' AS feed, CAST(_source_file_modified_at AS DATE) AS delivery_day,
           CASE WHEN product_id IS NULL THEN 'missing_product_id' END AS rej,
           NULL AS warn
    FROM mdm_products
    UNION ALL
    SELECT 'prodman_prices' AS feed, CAST(_source_file_modified_at AS DATE) AS delivery_day,
           CASE WHEN product_id IS NULL THEN 'missing_product_id' END AS rej,
           NULL AS warn
    FROM prodman_prices
    UNION ALL
    SELECT 'wms_inventory' AS feed, CAST(_source_file_modified_at AS DATE) AS delivery_day,
           CASE WHEN sku IS NULL THEN 'missing_sku'
                 WHEN warehouse_id IS NULL THEN 'missing_warehouse_id'
                 WHEN TRY_CAST(regexp_extract(quantity_on_hand, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL THEN 'missing_or_invalid_quantity'
                 WHEN TRY_CAST(regexp_extract(quantity_on_hand, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) < 0 THEN 'negative_quantity' END AS rej,
           NULL AS warn
    FROM wms_inventory
)
SELECT feed, delivery_day, CASE WHEN rej IS NOT NULL THEN 'rejected' ELSE 'warning' END AS _severity,
       coalesce(rej, warn) AS _finding_reason, count(*) AS findings
FROM evaluated
WHERE rej IS NOT NULL OR warn IS NOT NULL
GROUP BY ALL
