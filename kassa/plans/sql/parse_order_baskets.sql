WITH readable AS (
    SELECT seq, items FROM order_requests
    WHERE items IS NOT NULL AND json_valid(items) AND json_type(items) = 'ARRAY' AND json_array_length(items) > 0
),
elements AS (
    SELECT seq, unnest(json_extract(items, '$[*]')) AS el FROM readable
),
fields AS (
    SELECT seq,
        CASE WHEN json_type(el) = 'OBJECT'
             THEN CAST(round(TRY_CAST(json_extract_string(el, '$.product_id') AS DECIMAL(38,10)), 0) AS BIGINT) END AS product_id,
        CASE WHEN json_type(el) = 'OBJECT'
             THEN CAST(round(TRY_CAST(json_extract_string(el, '$.quantity') AS DECIMAL(38,10)), 0) AS BIGINT) END AS quantity
    FROM elements
)
SELECT seq, product_id, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(count(*) AS INTEGER) AS item_count
FROM fields GROUP BY seq, product_id
