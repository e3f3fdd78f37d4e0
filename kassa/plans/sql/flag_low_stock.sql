WITH {shop}
SELECT product_id, stock_quantity, reorder_level, stock_quantity <= reorder_level AS is_low_stock
FROM p_dist
