WITH {shop}
SELECT p.product_id, p.name, p.category, p.stock_quantity, p.reorder_level,
    CASE WHEN p.stock_quantity = 0 THEN 'OUT_OF_STOCK' ELSE 'LOW' END AS severity,
    CAST(greatest(round(p.reorder_level * r.restock_multiplier, 0) - p.stock_quantity, 1) AS BIGINT) AS restock_by
FROM p_dist p CROSS JOIN rules r
WHERE p.stock_quantity <= p.reorder_level
