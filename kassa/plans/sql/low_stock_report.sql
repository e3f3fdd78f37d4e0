WITH {shop}
SELECT product_id, name, category, stock_quantity, reorder_level,
    greatest(reorder_level - stock_quantity, 0) AS units_below_reorder_point,
    CASE WHEN stock_quantity = 0 THEN 'OUT_OF_STOCK' ELSE 'LOW' END AS severity
FROM p_dist
WHERE stock_quantity <= reorder_level
