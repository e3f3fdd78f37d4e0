WITH {shop},
per AS (
    SELECT order_id, count(*) AS n, sum(returned_quantity) AS back, bool_and(returned_quantity >= quantity) AS all_back
    FROM l_dist GROUP BY order_id
)
SELECT o.order_id, 'returned' AS new_status, CAST(per.n AS BIGINT) AS lines, CAST(per.back AS BIGINT) AS units_returned
FROM o_norm o JOIN per USING (order_id)
WHERE o.status = 'delivered' AND per.all_back
