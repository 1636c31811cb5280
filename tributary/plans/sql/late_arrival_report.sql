-- Accepted records delivered after a newer record of the same key, per feed (pairwise form).
WITH crm_customers_rows AS (
    SELECT row_number() OVER () AS rid, customer_id AS k, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END AS t, _source_file_modified_at AS ft
    FROM crm_customers WHERE customer_id IS NOT NULL AND (CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END) IS NOT NULL AND region IN ('AMER', 'EMEA', 'APAC')
),
crm_customers_late AS (
    SELECT r.rid, r.k, r.ft, min(s.ft) AS earliest_newer
    FROM crm_customers_rows r JOIN crm_customers_rows s ON s.k = r.k AND s.t > r.t AND s.ft < r.ft
    GROUP BY r.rid, r.k, r.ft
),
finance_credit_scores_rows AS (
    SELECT row_number() OVER () AS rid, customer_id AS k, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END AS t, _source_file_modified_at AS ft
    FROM finance_credit_scores WHERE customer_id IS NOT NULL AND (CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END) IS NOT NULL
),
finance_credit_scores_late AS (
    SELECT r.rid, r.k, r.ft, min(s.ft) AS earliest_newer
    FROM finance_credit_scores_rows r JOIN finance_credit_scores_rows s ON s.k = r.k AND s.t > r.t AND s.ft < r.ft
    GROUP BY r.rid, r.k, r.ft
),
finance_abc_classes_rows AS (
    SELECT row_number() OVER () AS rid, customer_id AS k, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END AS t, _source_file_modified_at AS ft
    FROM finance_abc_classes WHERE customer_id IS NOT NULL AND (CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END) IS NOT NULL
),
finance_abc_classes_late AS (
    SELECT r.rid, r.k, r.ft, min(s.ft) AS earliest_newer
    FROM finance_abc_classes_rows r JOIN finance_abc_classes_rows s ON s.k = r.k AND s.t > r.t AND s.ft < r.ft
    GROUP BY r.rid, r.k, r.ft
),
wms_inventory_rows AS (
    SELECT row_number() OVER () AS rid, sku || '|' || warehouse_id AS k, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END AS t, _source_file_modified_at AS ft
    FROM wms_inventory WHERE sku IS NOT NULL AND warehouse_id IS NOT NULL AND TRY_CAST(regexp_extract(quantity_on_hand, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NOT NULL AND TRY_CAST(regexp_extract(quantity_on_hand, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) >= 0
),
wms_inventory_late AS (
    SELECT r.rid, r.k, r.ft, min(s.ft) AS earliest_newer
    FROM wms_inventory_rows r JOIN wms_inventory_rows s ON s.k = r.k AND s.t > r.t AND s.ft < r.ft
    GROUP BY r.rid, r.k, r.ft
)
SELECT 'crm_customers' AS feed,
       (SELECT count(*) FROM crm_customers_rows) AS accepted_rows,
       (SELECT count(*) FROM crm_customers_late) AS late_rows,
       (SELECT count(DISTINCT k) FROM crm_customers_late) AS late_keys,
       (SELECT CAST(max(floor((epoch_us(ft) - epoch_us(earliest_newer)) / 86400000000)) AS INTEGER) FROM crm_customers_late) AS max_lag_days
UNION ALL
SELECT 'finance_credit_scores' AS feed,
       (SELECT count(*) FROM finance_credit_scores_rows) AS accepted_rows,
       (SELECT count(*) FROM finance_credit_scores_late) AS late_rows,
       (SELECT count(DISTINCT k) FROM finance_credit_scores_late) AS late_keys,
       (SELECT CAST(max(floor((epoch_us(ft) - epoch_us(earliest_newer)) / 86400000000)) AS INTEGER) FROM finance_credit_scores_late) AS max_lag_days
UNION ALL
SELECT 'finance_abc_classes' AS feed,
       (SELECT count(*) FROM finance_abc_classes_rows) AS accepted_rows,
       (SELECT count(*) FROM finance_abc_classes_late) AS late_rows,
       (SELECT count(DISTINCT k) FROM finance_abc_classes_late) AS late_keys,
       (SELECT CAST(max(floor((epoch_us(ft) - epoch_us(earliest_newer)) / 86400000000)) AS INTEGER) FROM finance_abc_classes_late) AS max_lag_days
UNION ALL
SELECT 'wms_inventory' AS feed,
       (SELECT count(*) FROM wms_inventory_rows) AS accepted_rows,
       (SELECT count(*) FROM wms_inventory_late) AS late_rows,
       (SELECT count(DISTINCT k) FROM wms_inventory_late) AS late_keys,
       (SELECT CAST(max(floor((epoch_us(ft) - epoch_us(earliest_newer)) / 86400000000)) AS INTEGER) FROM wms_inventory_late) AS max_lag_days
