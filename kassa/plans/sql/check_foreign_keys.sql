SELECT DISTINCT 'shop_orders' AS table_name, CAST(o.order_id AS VARCHAR) AS row_key, 'fk_orders_customer' AS rule,
    o.customer_id AS missing_id
FROM shop_orders o
WHERE o.customer_id IS NOT NULL AND o.customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'order_lines', CAST(l.order_detail_id AS VARCHAR), 'fk_od_order', l.order_id
FROM order_lines l
WHERE l.order_id IS NOT NULL AND l.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'order_lines', CAST(l.order_detail_id AS VARCHAR), 'fk_od_product', l.product_id
FROM order_lines l
WHERE l.product_id IS NOT NULL AND l.product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'stock_ledger', CAST(g.log_id AS VARCHAR), 'fk_logs_product', g.product_id
FROM stock_ledger g
WHERE g.product_id IS NOT NULL AND g.product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'stock_ledger', CAST(g.log_id AS VARCHAR), 'fk_logs_order', g.order_id
FROM stock_ledger g
WHERE g.order_id IS NOT NULL AND g.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
