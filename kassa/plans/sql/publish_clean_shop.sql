WITH {shop},
own AS (
    SELECT table_name, CAST(row_key AS BIGINT) AS row_key, rule FROM ({sql:check_customer_product_rows})
    UNION ALL SELECT table_name, CAST(row_key AS BIGINT), rule FROM ({sql:check_order_rows})
        WHERE rule NOT IN ('chk_orders_subtotal_non_negative', 'chk_orders_bulk_non_negative', 'chk_orders_orderdisc_non_negative',
                           'chk_orders_total_non_negative', 'chk_orders_discount_range')
    UNION ALL SELECT table_name, CAST(row_key AS BIGINT), rule FROM ({sql:check_ledger_rows}) WHERE table_name = 'stock_ledger'
    UNION ALL SELECT 'shop_orders', order_id, 'FUTURE_ORDER' FROM ({sql:check_future_orders})
),
customers1 AS (SELECT * FROM c_dist WHERE customer_id NOT IN (SELECT row_key FROM own WHERE table_name = 'shop_customers')),
lines1 AS (SELECT * FROM l_dist WHERE order_detail_id NOT IN (SELECT row_key FROM own WHERE table_name = 'order_lines')),
repeated AS (
    SELECT 'shop_customers' AS table_name, customer_id AS row_key, 'uq_customers_email' AS rule FROM customers1
        QUALIFY customer_id > min(customer_id) OVER (PARTITION BY strip_accents(lower(email)))
    UNION ALL SELECT 'order_lines', order_detail_id, 'uq_order_details_order_product' FROM lines1
        QUALIFY order_detail_id > min(order_detail_id) OVER (PARTITION BY order_id, product_id)
),
failed AS (SELECT table_name, row_key FROM own UNION SELECT table_name, row_key FROM repeated),
customers2 AS (SELECT customer_id FROM c_dist WHERE ('shop_customers', customer_id) NOT IN (SELECT (table_name, row_key) FROM failed)),
products2 AS (SELECT product_id FROM p_dist WHERE ('shop_products', product_id) NOT IN (SELECT (table_name, row_key) FROM failed)),
orders2 AS (
    SELECT order_id FROM o_norm WHERE ('shop_orders', order_id) NOT IN (SELECT (table_name, row_key) FROM failed)
        AND customer_id IN (SELECT customer_id FROM customers2)
),
refs AS (
    SELECT 'shop_orders' AS table_name, order_id AS row_key, 'fk_orders_customer' AS rule FROM o_norm
        WHERE customer_id NOT IN (SELECT customer_id FROM customers2)
    UNION ALL SELECT 'order_lines', order_detail_id, 'fk_od_order' FROM l_dist WHERE order_id NOT IN (SELECT order_id FROM orders2)
    UNION ALL SELECT 'order_lines', order_detail_id, 'fk_od_product' FROM l_dist WHERE product_id NOT IN (SELECT product_id FROM products2)
    UNION ALL SELECT 'stock_ledger', log_id, 'fk_logs_product' FROM g_dist WHERE product_id NOT IN (SELECT product_id FROM products2)
    UNION ALL SELECT 'stock_ledger', log_id, 'fk_logs_order' FROM g_dist WHERE order_id NOT IN (SELECT order_id FROM orders2)
),
found AS (
    SELECT *, 1 AS stage FROM own
    UNION ALL SELECT *, 2 FROM repeated
    UNION ALL SELECT *, 3 FROM refs WHERE (table_name, row_key) NOT IN (SELECT (table_name, row_key) FROM failed)
)
SELECT table_name, row_key, stage, list_sort(list(rule)) AS rules FROM found GROUP BY table_name, row_key, stage
