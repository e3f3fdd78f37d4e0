WITH {shop},
categories AS (
    SELECT product_id, CASE WHEN category IS NOT NULL THEN
        first_value(category) OVER (PARTITION BY strip_accents(lower(category)) ORDER BY product_id) END AS category
    FROM p_dist
)
SELECT CAST(date_trunc('month', o.placed_at) AS DATE) AS month, c.category,
    count(DISTINCT l.order_id) AS orders,
    CAST(sum(l.quantity) AS BIGINT) AS units_sold,
    CAST(sum(l.returned_quantity) AS BIGINT) AS units_returned,
    CAST(round(sum(CAST(
        round(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (1 - l.line_rate), 2)
        - round(CAST(l.returned_quantity AS DECIMAL(10,0)) * l.unit_price * (1 - l.line_rate), 2) AS DECIMAL(18,2))
        * (1 - o.order_discount_rate)), 2) AS DECIMAL(20,2)) AS net_revenue
FROM l_rated l JOIN o_money o USING (order_id) JOIN categories c USING (product_id)
WHERE o.status <> 'cancelled'
GROUP BY 1, 2
