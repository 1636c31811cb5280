-- Exact repeated records per feed, within and across files.
SELECT 'sap_orders' AS feed, count(*) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id, product_id, order_date, quantity, amount, status, shipping_region, _source_file, _source_file_modified_at FROM sap_orders)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id, product_id, order_date, quantity, amount, status, shipping_region, _source_file, _source_file_modified_at FROM sap_orders)) AS same_file_repeats,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id, product_id, order_date, quantity, amount, status, shipping_region, _source_file, _source_file_modified_at FROM sap_orders))
         - (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id, product_id, order_date, quantity, amount, status, shipping_region FROM sap_orders)) AS cross_file_repeats
FROM sap_orders
UNION ALL
SELECT 'webshop_orders' AS feed, count(*) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id, product_id, order_date, quantity, amount, status, shipping_region, _source_file, _source_file_modified_at FROM webshop_orders)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id, product_id, order_date, quantity, amount, status, shipping_region, _source_file, _source_file_modified_at FROM webshop_orders)) AS same_file_repeats,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id, product_id, order_date, quantity, amount, status, shipping_region, _source_file, _source_file_modified_at FROM webshop_orders))
         - (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id, product_id, order_date, quantity, amount, status, shipping_region FROM webshop_orders)) AS cross_file_repeats
FROM webshop_orders
UNION ALL
SELECT 'crm_customers' AS feed, count(*) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT customer_id, first_name, last_name, email, phone, address_line1, city, state_province, postal_code, country, region, updated_at, _source_file, _source_file_modified_at FROM crm_customers)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id, first_name, last_name, email, phone, address_line1, city, state_province, postal_code, country, region, updated_at, _source_file, _source_file_modified_at FROM crm_customers)) AS same_file_repeats,
       (SELECT count(*) FROM (SELECT DISTINCT customer_id, first_name, last_name, email, phone, address_line1, city, state_province, postal_code, country, region, updated_at, _source_file, _source_file_modified_at FROM crm_customers))
         - (SELECT count(*) FROM (SELECT DISTINCT customer_id, first_name, last_name, email, phone, address_line1, city, state_province, postal_code, country, region, updated_at FROM crm_customers)) AS cross_file_repeats
FROM crm_customers
UNION ALL
SELECT 'finance_credit_scores' AS feed, count(*) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT customer_id, credit_score, updated_at, _source_file, _source_file_modified_at FROM finance_credit_scores)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id, credit_score, updated_at, _source_file, _source_file_modified_at FROM finance_credit_scores)) AS same_file_repeats,
       (SELECT count(*) FROM (SELECT DISTINCT customer_id, credit_score, updated_at, _source_file, _source_file_modified_at FROM finance_credit_scores))
         - (SELECT count(*) FROM (SELECT DISTINCT customer_id, credit_score, updated_at FROM finance_credit_scores)) AS cross_file_repeats
FROM finance_credit_scores
UNION ALL
SELECT 'finance_abc_classes' AS feed, count(*) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT customer_id, abc_class, updated_at, _source_file, _source_file_modified_at FROM finance_abc_classes)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id, abc_class, updated_at, _source_file, _source_file_modified_at FROM finance_abc_classes)) AS same_file_repeats,
       (SELECT count(*) FROM (SELECT DISTINCT customer_id, abc_class, updated_at, _source_file, _source_file_modified_at FROM finance_abc_classes))
         - (SELECT count(*) FROM (SELECT DISTINCT customer_id, abc_class, updated_at FROM finance_abc_classes)) AS cross_file_repeats
FROM finance_abc_classes
UNION ALL
SELECT 'mdm_products' AS feed, count(*) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT product_id, product_name, category, subcategory, updated_at, _source_file, _source_file_modified_at FROM mdm_products)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_id, product_name, category, subcategory, updated_at, _source_file, _source_file_modified_at FROM mdm_products)) AS same_file_repeats,
       (SELECT count(*) FROM (SELECT DISTINCT product_id, product_name, category, subcategory, updated_at, _source_file, _source_file_modified_at FROM mdm_products))
         - (SELECT count(*) FROM (SELECT DISTINCT product_id, product_name, category, subcategory, updated_at FROM mdm_products)) AS cross_file_repeats
FROM mdm_products
UNION ALL
SELECT 'prodman_prices' AS feed, count(*) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT product_id, reference_price, _source_file, _source_file_modified_at FROM prodman_prices)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_id, reference_price, _source_file, _source_file_modified_at FROM prodman_prices)) AS same_file_repeats,
       (SELECT count(*) FROM (SELECT DISTINCT product_id, reference_price, _source_file, _source_file_modified_at FROM prodman_prices))
         - (SELECT count(*) FROM (SELECT DISTINCT product_id, reference_price FROM prodman_prices)) AS cross_file_repeats
FROM prodman_prices
UNION ALL
SELECT 'wms_inventory' AS feed, count(*) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT sku, warehouse_id, quantity_on_hand, updated_at, _source_file, _source_file_modified_at FROM wms_inventory)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT sku, warehouse_id, quantity_on_hand, updated_at, _source_file, _source_file_modified_at FROM wms_inventory)) AS same_file_repeats,
       (SELECT count(*) FROM (SELECT DISTINCT sku, warehouse_id, quantity_on_hand, updated_at, _source_file, _source_file_modified_at FROM wms_inventory))
         - (SELECT count(*) FROM (SELECT DISTINCT sku, warehouse_id, quantity_on_hand, updated_at FROM wms_inventory)) AS cross_file_repeats
FROM wms_inventory
