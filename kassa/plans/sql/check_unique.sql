WITH {shop},
pk AS (
    SELECT 'shop_customers' AS table_name, CAST(customer_id AS VARCHAR) AS row_key, 'pk_shop_customers' AS rule, count(*) AS copies
        FROM shop_customers GROUP BY customer_id HAVING count(*) > 1
    UNION ALL SELECT 'shop_products', CAST(product_id AS VARCHAR), 'pk_shop_products', count(*)
        FROM shop_products GROUP BY product_id HAVING count(*) > 1
    UNION ALL SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'pk_shop_orders', count(*)
        FROM shop_orders GROUP BY order_id HAVING count(*) > 1
    UNION ALL SELECT 'order_lines', CAST(order_detail_id AS VARCHAR), 'pk_order_lines', count(*)
        FROM order_lines GROUP BY order_detail_id HAVING count(*) > 1
    UNION ALL SELECT 'stock_ledger', CAST(log_id AS VARCHAR), 'pk_stock_ledger', count(*)
        FROM stock_ledger GROUP BY log_id HAVING count(*) > 1
    UNION ALL SELECT 'business_rules', lower(trim(rule_key)), 'pk_business_rules', count(*)
        FROM business_rules GROUP BY lower(trim(rule_key)) HAVING count(*) > 1
),
emails AS (
    SELECT DISTINCT customer_id, strip_accents(lower(email)) AS e FROM c_dist WHERE email IS NOT NULL
),
email_groups AS (SELECT e, count(*) AS n FROM emails GROUP BY e HAVING count(*) > 1),
pairs AS (SELECT DISTINCT order_detail_id, order_id, product_id FROM l_dist WHERE order_id IS NOT NULL OR product_id IS NOT NULL),
pair_groups AS (SELECT order_id, product_id, count(*) AS n FROM pairs GROUP BY order_id, product_id HAVING count(*) > 1)
SELECT table_name, row_key, rule, CAST(copies AS BIGINT) AS copies FROM pk
UNION ALL
SELECT 'shop_customers', CAST(m.customer_id AS VARCHAR), 'uq_customers_email', CAST(g.n AS BIGINT)
FROM emails m JOIN email_groups g USING (e)
UNION ALL
SELECT 'order_lines', CAST(p.order_detail_id AS VARCHAR), 'uq_order_details_order_product', CAST(g.n AS BIGINT)
FROM pairs p JOIN pair_groups g ON g.order_id IS NOT DISTINCT FROM p.order_id AND g.product_id IS NOT DISTINCT FROM p.product_id
