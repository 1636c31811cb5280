-- Latest full-width change row per customer.
WITH crm AS (SELECT *, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END AS ts FROM crm_customers),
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
)
SELECT customer_id, first_name, last_name, email, phone, address_line1, city, state_province, postal_code, country, region, credit_score, abc_class, updated_at, _driving_table
FROM changes
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, address_line1 DESC NULLS LAST, city DESC NULLS LAST, state_province DESC NULLS LAST, postal_code DESC NULLS LAST, country DESC NULLS LAST, region DESC NULLS LAST, credit_score DESC NULLS LAST, abc_class DESC NULLS LAST, _driving_table DESC NULLS LAST) = 1
