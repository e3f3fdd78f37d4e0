WITH {shop}
SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS log_id, product_id,
    CAST(NULL AS BIGINT) AS order_id, stock_quantity AS change_amount, stock_quantity AS balance_after,
    'INITIAL' AS reason
FROM p_dist
WHERE stock_quantity > 0
