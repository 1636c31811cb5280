-- The customer and product version each current order falls in.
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
),
crm AS (SELECT *, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END AS ts FROM crm_customers),
cs AS (SELECT *, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END AS ts, TRY_CAST(regexp_extract(credit_score, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS score FROM finance_credit_scores),
abc AS (SELECT *, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END AS ts FROM finance_abc_classes),
crm_ev AS (
    SELECT * FROM crm WHERE customer_id IS NOT NULL AND ts IS NOT NULL AND region IN ('AMER', 'EMEA', 'APAC')
    QUALIFY row_number() OVER (PARTITION BY customer_id, ts ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, address_line1 DESC NULLS LAST, city DESC NULLS LAST, state_province DESC NULLS LAST, postal_code DESC NULLS LAST, country DESC NULLS LAST, region DESC NULLS LAST) = 1
),
cs_ev AS (
    SELECT * FROM cs WHERE customer_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, ts ORDER BY credit_score DESC NULLS LAST) = 1
),
abc_ev AS (
    SELECT * FROM abc WHERE customer_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, ts ORDER BY abc_class DESC NULLS LAST) = 1
),
crm_latest AS (
    SELECT * FROM crm WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ts DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, address_line1 DESC NULLS LAST, city DESC NULLS LAST, state_province DESC NULLS LAST, postal_code DESC NULLS LAST, country DESC NULLS LAST, region DESC NULLS LAST) = 1
),
cs_latest AS (
    SELECT * FROM cs WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ts DESC NULLS LAST, credit_score DESC NULLS LAST) = 1
),
abc_latest AS (
    SELECT * FROM abc WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ts DESC NULLS LAST, abc_class DESC NULLS LAST) = 1
),
changes AS (
    SELECT e.customer_id, e.first_name, e.last_name, e.email, e.phone, e.address_line1, e.city, e.state_province, e.postal_code, e.country, e.region,
           c.score AS credit_score, a.abc_class, e.ts AS updated_at, 'crm_customers' AS _driving_table
    FROM crm_ev e LEFT JOIN cs_latest c ON c.customer_id = e.customer_id
                  LEFT JOIN abc_latest a ON a.customer_id = e.customer_id
    UNION ALL
    SELECT e.customer_id, m.first_name, m.last_name, m.email, m.phone, m.address_line1, m.city, m.state_province, m.postal_code, m.country, m.region,
           e.score AS credit_score, a.abc_class, e.ts AS updated_at, 'finance_credit_scores' AS _driving_table
    FROM cs_ev e LEFT JOIN crm_latest m ON m.customer_id = e.customer_id
                 LEFT JOIN abc_latest a ON a.customer_id = e.customer_id
    UNION ALL
    SELECT e.customer_id, m.first_name, m.last_name, m.email, m.phone, m.address_line1, m.city, m.state_province, m.postal_code, m.country, m.region,
           c.score AS credit_score, e.abc_class, e.ts AS updated_at, 'finance_abc_classes' AS _driving_table
    FROM abc_ev e LEFT JOIN crm_latest m ON m.customer_id = e.customer_id
                  LEFT JOIN cs_latest c ON c.customer_id = e.customer_id
),
cust_ev AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, address_line1 DESC NULLS LAST, city DESC NULLS LAST, state_province DESC NULLS LAST, postal_code DESC NULLS LAST, country DESC NULLS LAST, region DESC NULLS LAST, credit_score DESC NULLS LAST, abc_class DESC NULLS LAST, _driving_table DESC NULLS LAST) = 1
),
cust_flag AS (
    SELECT *, CASE WHEN row_number() OVER w = 1 OR NOT (address_line1 IS NOT DISTINCT FROM lag(address_line1) OVER w AND city IS NOT DISTINCT FROM lag(city) OVER w AND state_province IS NOT DISTINCT FROM lag(state_province) OVER w AND postal_code IS NOT DISTINCT FROM lag(postal_code) OVER w AND country IS NOT DISTINCT FROM lag(country) OVER w AND region IS NOT DISTINCT FROM lag(region) OVER w AND credit_score IS NOT DISTINCT FROM lag(credit_score) OVER w AND abc_class IS NOT DISTINCT FROM lag(abc_class) OVER w) THEN 1 ELSE 0 END AS opens
    FROM cust_ev WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
),
cust_num AS (
    SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY updated_at ROWS UNBOUNDED PRECEDING) AS version
    FROM cust_flag
),
cust_last AS (
    SELECT *, CASE WHEN version = 1 THEN TIMESTAMP '1900-01-01 00:00:00'
                   ELSE min(updated_at) OVER (PARTITION BY customer_id, version) END AS __START_AT
    FROM cust_num
    QUALIFY row_number() OVER (PARTITION BY customer_id, version ORDER BY updated_at DESC) = 1
),
cust_dim AS (
    SELECT *, lead(__START_AT) OVER (PARTITION BY customer_id ORDER BY __START_AT) AS __END_AT,
           CAST(('0x' || substr(sha256(customer_id || ':' || CAST(epoch_us(__START_AT) AS VARCHAR)), 1, 15)) AS BIGINT) AS skey
    FROM cust_last
),
mdm_ev AS (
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
),
matched AS (
    SELECT o.*, c.skey AS customer_key, c.__START_AT AS customer_version_start, c.region AS customer_region,
           c.abc_class AS customer_abc_class,
           p.skey AS product_key, p.__START_AT AS product_version_start, p.category AS product_category,
           p.reference_price AS product_reference_price
    FROM all_current o
    LEFT JOIN cust_dim c ON c.customer_id = o.customer_id
         AND c.__START_AT <= CAST(o.order_date AS TIMESTAMP)
         AND (c.__END_AT IS NULL OR CAST(o.order_date AS TIMESTAMP) < c.__END_AT)
    LEFT JOIN prod_dim p ON p.product_id = o.product_id
         AND p.__START_AT <= CAST(o.order_date AS TIMESTAMP)
         AND (p.__END_AT IS NULL OR CAST(o.order_date AS TIMESTAMP) < p.__END_AT)
)
SELECT order_source, order_id, customer_id, product_id, order_date, customer_version_start, product_version_start
FROM matched
