WITH {shop},
bought AS (
    SELECT DISTINCT order_id, product_id
    FROM l_dist JOIN o_norm USING (order_id)
    WHERE status <> 'cancelled' AND quantity > 0 AND product_id IN (SELECT product_id FROM p_dist)
),
counts AS (SELECT product_id, count(*) AS orders FROM bought GROUP BY product_id),
shared AS (
    SELECT a.product_id, b.product_id AS partner_id, count(*) AS shared_orders
    FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY 1, 2
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_orders DESC, partner_id) AS place FROM shared
)
SELECT product_id, partner_id, CAST(place AS INTEGER) AS place, orders, shared_orders,
    CAST(shared_orders AS DOUBLE) / orders AS share
FROM placed JOIN counts USING (product_id)
WHERE place <= 5
