WITH {shop},
sums AS (SELECT product_id, sum(change_amount) AS total FROM g_dist GROUP BY product_id)
SELECT p.product_id, p.name, p.stock_quantity AS balance_on_product,
    CAST(coalesce(s.total, 0) AS BIGINT) AS sum_of_ledger,
    CAST(p.stock_quantity - coalesce(s.total, 0) AS BIGINT) AS difference,
    p.stock_quantity - coalesce(s.total, 0) = 0 AS is_balanced
FROM p_dist p LEFT JOIN sums s USING (product_id)
