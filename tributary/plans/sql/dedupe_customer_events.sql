-- Accepted raw rows per customer event and feed.
SELECT 'crm_customers' AS _driving_table, customer_id, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END AS updated_at, count(*) AS copies
FROM crm_customers WHERE NOT coalesce(customer_id IS NULL OR (CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END) IS NULL OR region IS NULL OR region NOT IN ('AMER', 'EMEA', 'APAC'), FALSE) GROUP BY ALL
UNION ALL
SELECT 'finance_credit_scores' AS _driving_table, customer_id, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END AS updated_at, count(*) AS copies
FROM finance_credit_scores WHERE NOT coalesce(customer_id IS NULL OR (CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END) IS NULL, FALSE) GROUP BY ALL
UNION ALL
SELECT 'finance_abc_classes' AS _driving_table, customer_id, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END AS updated_at, count(*) AS copies
FROM finance_abc_classes WHERE NOT coalesce(customer_id IS NULL OR (CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END) IS NULL, FALSE) GROUP BY ALL
