WITH {shop},
sized AS (
    SELECT seq, customer_id, items,
        CASE WHEN items IS NOT NULL AND json_valid(items) AND json_type(items) = 'ARRAY'
             THEN json_array_length(items) END AS size
    FROM order_requests
),
elements AS (
    SELECT seq, unnest(json_extract(items, '$[*]')) AS el FROM sized WHERE size > 0
),
fields AS (
    SELECT seq,
        CASE WHEN json_type(el) = 'OBJECT'
             THEN CAST(round(TRY_CAST(json_extract_string(el, '$.product_id') AS DECIMAL(38,10)), 0) AS BIGINT) END AS product_id,
        CASE WHEN json_type(el) = 'OBJECT'
             THEN CAST(round(TRY_CAST(json_extract_string(el, '$.quantity') AS DECIMAL(38,10)), 0) AS BIGINT) END AS quantity
    FROM elements
),
merged AS (
    SELECT seq, product_id, sum(quantity) AS quantity FROM fields GROUP BY seq, product_id
),
per AS (
    SELECT m.seq, count(*) AS item_lines, sum(m.quantity) AS units,
        bool_or(m.product_id IS NULL OR m.quantity IS NULL OR m.quantity <= 0) AS bad_item,
        bool_or(m.product_id IS NOT NULL AND p.product_id IS NULL) AS unknown_product
    FROM merged m LEFT JOIN (SELECT DISTINCT product_id FROM p_dist) p USING (product_id)
    GROUP BY m.seq
)
SELECT s.seq, s.customer_id,
    CASE WHEN coalesce(s.size, 0) <= 0 THEN 'BAD_PAYLOAD'
         WHEN per.bad_item THEN 'BAD_ITEM'
         WHEN c.is_active IS NOT TRUE THEN 'INACTIVE_OR_UNKNOWN_CUSTOMER'
         WHEN per.unknown_product THEN 'UNKNOWN_PRODUCT' END AS error_code,
    CASE WHEN coalesce(s.size, 0) <= 0 THEN NULL ELSE CAST(per.item_lines AS INTEGER) END AS item_lines,
    CASE WHEN coalesce(s.size, 0) <= 0 THEN NULL ELSE CAST(per.units AS BIGINT) END AS units
FROM sized s
LEFT JOIN per USING (seq)
LEFT JOIN c_dist c ON c.customer_id = s.customer_id
