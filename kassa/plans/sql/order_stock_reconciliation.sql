WITH {shop},
wanted AS (
    SELECT order_id, product_id, sum(quantity - returned_quantity) AS units FROM l_dist GROUP BY order_id, product_id
),
booked AS (
    SELECT order_id, product_id, -sum(change_amount) AS units FROM g_dist WHERE order_id IS NOT NULL GROUP BY order_id, product_id
),
pairs AS (
    SELECT order_id, product_id, w.units AS wanted, b.units AS booked
    FROM wanted w FULL JOIN booked b USING (order_id, product_id)
),
compared AS (
    SELECT p.*, o.status, CASE WHEN o.status = 'cancelled' THEN 0 ELSE coalesce(wanted, 0) END AS expected
    FROM pairs p LEFT JOIN o_norm o USING (order_id)
)
SELECT order_id, product_id,
    CASE WHEN booked IS NULL THEN 'NOT_BOOKED' WHEN wanted IS NULL THEN 'NO_LINE' ELSE 'WRONG_UNITS' END AS finding,
    status, CAST(expected AS BIGINT) AS expected_units, CAST(coalesce(booked, 0) AS BIGINT) AS booked_units
FROM compared
WHERE expected <> coalesce(booked, 0)
