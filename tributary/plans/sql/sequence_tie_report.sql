-- Keys whose accepted records tie on sequence but differ in content.
SELECT 'sap_orders' AS feed, k AS key, s AS sequence, count(*) AS variants
FROM (SELECT DISTINCT order_id AS k, _source_file_modified_at AS s, order_id, customer_id, product_id, order_date, quantity, amount, status, shipping_region FROM sap_orders WHERE NOT coalesce(order_id IS NULL OR TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL OR TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) <= 0 OR amount IS NULL OR amount <= 0, FALSE))
WHERE s IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'webshop_orders' AS feed, k AS key, s AS sequence, count(*) AS variants
FROM (SELECT DISTINCT order_id AS k, _source_file_modified_at AS s, order_id, customer_id, product_id, order_date, quantity, amount, status, shipping_region FROM webshop_orders WHERE NOT coalesce(order_id IS NULL OR TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL OR TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) <= 0 OR amount IS NULL OR amount <= 0, FALSE))
WHERE s IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'crm_customers' AS feed, k AS key, s AS sequence, count(*) AS variants
FROM (SELECT DISTINCT customer_id AS k, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END AS s, customer_id, first_name, last_name, email, phone, address_line1, city, state_province, postal_code, country, region, updated_at FROM crm_customers WHERE NOT coalesce(customer_id IS NULL OR (CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END) IS NULL OR region IS NULL OR region NOT IN ('AMER', 'EMEA', 'APAC'), FALSE))
WHERE s IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'finance_credit_scores' AS feed, k AS key, s AS sequence, count(*) AS variants
FROM (SELECT DISTINCT customer_id AS k, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END AS s, customer_id, credit_score, updated_at FROM finance_credit_scores WHERE NOT coalesce(customer_id IS NULL OR (CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END) IS NULL, FALSE))
WHERE s IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'finance_abc_classes' AS feed, k AS key, s AS sequence, count(*) AS variants
FROM (SELECT DISTINCT customer_id AS k, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END AS s, customer_id, abc_class, updated_at FROM finance_abc_classes WHERE NOT coalesce(customer_id IS NULL OR (CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END) IS NULL, FALSE))
WHERE s IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'mdm_products' AS feed, k AS key, s AS sequence, count(*) AS variants
FROM (SELECT DISTINCT product_id AS k, _source_file_modified_at AS s, product_id, product_name, category, subcategory, updated_at FROM mdm_products WHERE NOT coalesce(product_id IS NULL, FALSE))
WHERE s IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'prodman_prices' AS feed, k AS key, s AS sequence, count(*) AS variants
FROM (SELECT DISTINCT product_id AS k, _source_file_modified_at AS s, product_id, reference_price FROM prodman_prices WHERE NOT coalesce(product_id IS NULL, FALSE))
WHERE s IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'wms_inventory' AS feed, k AS key, s AS sequence, count(*) AS variants
FROM (SELECT DISTINCT sku || '|' || warehouse_id AS k, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END AS s, sku, warehouse_id, quantity_on_hand, updated_at FROM wms_inventory WHERE NOT coalesce(sku IS NULL OR warehouse_id IS NULL OR TRY_CAST(regexp_extract(quantity_on_hand, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL OR TRY_CAST(regexp_extract(quantity_on_hand, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) < 0, FALSE))
WHERE s IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
