-- Every raw order row of both channels with its first failing reject rule and its warning.
WITH raw AS (
    SELECT 'sap' AS order_source, * FROM sap_orders
    UNION ALL
    SELECT 'webshop' AS order_source, * FROM webshop_orders
)
SELECT *,
       CASE WHEN order_id IS NULL THEN 'missing_order_id'
            WHEN TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL THEN 'missing_or_invalid_quantity'
            WHEN TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) <= 0 THEN 'non_positive_quantity'
            WHEN amount IS NULL THEN 'missing_or_invalid_amount'
            WHEN amount <= 0 THEN 'non_positive_amount' END AS _rejection_reason,
       CASE WHEN status NOT IN ('pending', 'completed', 'cancelled', 'refunded') THEN 'unknown_status' END AS _warning_reason
FROM raw
