-- Current stock of each sku across warehouses.
WITH inv AS (
    SELECT sku, warehouse_id, TRY_CAST(regexp_extract(quantity_on_hand, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS quantity_on_hand, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END AS updated_at, _source_file
    FROM wms_inventory
    WHERE sku IS NOT NULL AND warehouse_id IS NOT NULL
      AND TRY_CAST(regexp_extract(quantity_on_hand, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NOT NULL AND TRY_CAST(regexp_extract(quantity_on_hand, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) >= 0
),
cur AS (
    SELECT sku, warehouse_id, quantity_on_hand, updated_at, CAST(now() AS TIMESTAMP) AS _ingested_at, CAST(now() AS TIMESTAMP) AS _updated_at
    FROM inv
    QUALIFY row_number() OVER (PARTITION BY sku, warehouse_id ORDER BY updated_at DESC NULLS LAST, quantity_on_hand DESC NULLS LAST, _source_file DESC NULLS LAST) = 1
)
SELECT sku, count(*) AS warehouses, sum(quantity_on_hand) AS total_quantity_on_hand,
       min(quantity_on_hand) AS min_quantity_on_hand
FROM cur GROUP BY sku
