-- When each order was first seen and reached each status, and what changed since.
WITH log AS (
    WITH raw AS (
        SELECT 'sap' AS order_source, * FROM sap_orders
        UNION ALL
        SELECT 'webshop' AS order_source, * FROM webshop_orders
    )
    SELECT order_source, order_id, customer_id, product_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS order_date,
           TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS quantity, amount, status, shipping_region, _source_file, _source_file_modified_at
    FROM raw
    WHERE NOT (order_id IS NULL OR TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL OR TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) <= 0 OR amount IS NULL OR amount <= 0)
    QUALIFY row_number() OVER (PARTITION BY order_source, order_id, _source_file_modified_at ORDER BY customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST, quantity DESC NULLS LAST, amount DESC NULLS LAST, status DESC NULLS LAST, shipping_region DESC NULLS LAST, _source_file DESC NULLS LAST) = 1
),
numbered AS (
    SELECT *, row_number() OVER w AS n, lag(status) OVER w AS before
    FROM log WINDOW w AS (PARTITION BY order_source, order_id ORDER BY _source_file_modified_at)
)
SELECT order_source, order_id, min(_source_file_modified_at) AS first_seen_at,
       min(_source_file_modified_at) FILTER (status = 'pending') AS pending_at,
       min(_source_file_modified_at) FILTER (status = 'completed') AS completed_at,
       min(_source_file_modified_at) FILTER (status = 'cancelled') AS cancelled_at,
       min(_source_file_modified_at) FILTER (status = 'refunded') AS refunded_at,
       last(status ORDER BY n) AS status, first(amount ORDER BY n) AS first_amount, last(amount ORDER BY n) AS amount,
       count(*) FILTER (n > 1 AND status IS DISTINCT FROM before) AS status_changes,
       CAST((epoch_us(completed_at) - epoch_us(first_seen_at)) // 86400000000 AS INTEGER) AS days_to_complete
FROM numbered GROUP BY order_source, order_id
