-- Raw rows per feed split into accepted, rejected and warned-only.
SELECT 'sap_orders' AS feed, count(*) AS raw_rows,
       count(*) - count(*) FILTER (WHERE coalesce(order_id IS NULL OR TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL OR TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) <= 0 OR amount IS NULL OR amount <= 0, FALSE)) AS accepted,
       count(*) FILTER (WHERE coalesce(order_id IS NULL OR TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL OR TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) <= 0 OR amount IS NULL OR amount <= 0, FALSE)) AS rejected,
       count(*) FILTER (WHERE NOT coalesce(order_id IS NULL OR TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL OR TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) <= 0 OR amount IS NULL OR amount <= 0, FALSE) AND coalesce(status NOT IN ('pending', 'completed', 'cancelled', 'refunded'), FALSE)) AS warned_only
FROM sap_orders
UNION ALL
SELECT 'webshop_orders' AS feed, count(*) AS raw_rows,
       count(*) - count(*) FILTER (WHERE coalesce(order_id IS NULL OR TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL OR TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) <= 0 OR amount IS NULL OR amount <= 0, FALSE)) AS accepted,
       count(*) FILTER (WHERE coalesce(order_id IS NULL OR TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL OR TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) <= 0 OR amount IS NULL OR amount <= 0, FALSE)) AS rejected,
       count(*) FILTER (WHERE NOT coalesce(order_id IS NULL OR TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL OR TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) <= 0 OR amount IS NULL OR amount <= 0, FALSE) AND coalesce(status NOT IN ('pending', 'completed', 'cancelled', 'refunded'), FALSE)) AS warned_only
FROM webshop_orders
UNION ALL
SELECT 'crm_customers' AS feed, count(*) AS raw_rows,
       count(*) - count(*) FILTER (WHERE coalesce(customer_id IS NULL OR (CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END) IS NULL OR region IS NULL OR region NOT IN ('AMER', 'EMEA', 'APAC'), FALSE)) AS accepted,
       count(*) FILTER (WHERE coalesce(customer_id IS NULL OR (CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END) IS NULL OR region IS NULL OR region NOT IN ('AMER', 'EMEA', 'APAC'), FALSE)) AS rejected,
       count(*) FILTER (WHERE NOT coalesce(customer_id IS NULL OR (CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END) IS NULL OR region IS NULL OR region NOT IN ('AMER', 'EMEA', 'APAC'), FALSE) AND coalesce(FALSE, FALSE)) AS warned_only
FROM crm_customers
UNION ALL
SELECT 'finance_credit_scores' AS feed, count(*) AS raw_rows,
       count(*) - count(*) FILTER (WHERE coalesce(customer_id IS NULL OR (CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END) IS NULL, FALSE)) AS accepted,
       count(*) FILTER (WHERE coalesce(customer_id IS NULL OR (CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END) IS NULL, FALSE)) AS rejected,
       count(*) FILTER (WHERE NOT coalesce(customer_id IS NULL OR (CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END) IS NULL, FALSE) AND coalesce(FALSE, FALSE)) AS warned_only
FROM finance_credit_scores
UNION ALL
SELECT 'finance_abc_classes' AS feed, count(*) AS raw_rows,
       count(*) - count(*) FILTER (WHERE coalesce(customer_id IS NULL OR (CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END) IS NULL, FALSE)) AS accepted,
       count(*) FILTER (WHERE coalesce(customer_id IS NULL OR (CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END) IS NULL, FALSE)) AS rejected,
       count(*) FILTER (WHERE NOT coalesce(customer_id IS NULL OR (CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END) IS NULL, FALSE) AND coalesce(FALSE, FALSE)) AS warned_only
FROM finance_abc_classes
UNION ALL
SELECT 'mdm_products' AS feed, count(*) AS raw_rows,
       count(*) - count(*) FILTER (WHERE coalesce(product_id IS NULL, FALSE)) AS accepted,
       count(*) FILTER (WHERE coalesce(product_id IS NULL, FALSE)) AS rejected,
       count(*) FILTER (WHERE NOT coalesce(product_id IS NULL, FALSE) AND coalesce(FALSE, FALSE)) AS warned_only
FROM mdm_products
UNION ALL
SELECT 'prodman_prices' AS feed, count(*) AS raw_rows,
       count(*) - count(*) FILTER (WHERE coalesce(product_id IS NULL, FALSE)) AS accepted,
       count(*) FILTER (WHERE coalesce(product_id IS NULL, FALSE)) AS rejected,
       count(*) FILTER (WHERE NOT coalesce(product_id IS NULL, FALSE) AND coalesce(FALSE, FALSE)) AS warned_only
FROM prodman_prices
UNION ALL
SELECT 'wms_inventory' AS feed, count(*) AS raw_rows,
       count(*) - count(*) FILTER (WHERE coalesce(sku IS NULL OR warehouse_id IS NULL OR TRY_CAST(regexp_extract(quantity_on_hand, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL OR TRY_CAST(regexp_extract(quantity_on_hand, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) < 0, FALSE)) AS accepted,
       count(*) FILTER (WHERE coalesce(sku IS NULL OR warehouse_id IS NULL OR TRY_CAST(regexp_extract(quantity_on_hand, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL OR TRY_CAST(regexp_extract(quantity_on_hand, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) < 0, FALSE)) AS rejected,
       count(*) FILTER (WHERE NOT coalesce(sku IS NULL OR warehouse_id IS NULL OR TRY_CAST(regexp_extract(quantity_on_hand, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL OR TRY_CAST(regexp_extract(quantity_on_hand, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) < 0, FALSE) AND coalesce(FALSE, FALSE)) AS warned_only
FROM wms_inventory
