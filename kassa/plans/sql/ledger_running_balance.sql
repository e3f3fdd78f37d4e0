WITH {shop}
SELECT log_id, product_id,
    CAST(sum(change_amount) OVER (PARTITION BY product_id ORDER BY log_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS rebuilt_balance,
    balance_after AS stored_balance,
    sum(change_amount) OVER (PARTITION BY product_id ORDER BY log_id ROWS UNBOUNDED PRECEDING) = balance_after AS matches
FROM g_dist
