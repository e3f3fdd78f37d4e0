WITH stats AS (
    SELECT 'shop_customers' AS table_name, (SELECT count(*) FROM shop_customers) AS rows_read,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS rows_kept,
        (SELECT count(DISTINCT customer_id) FROM shop_customers) AS distinct_keys
    UNION ALL SELECT 'shop_products', (SELECT count(*) FROM shop_products),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)), (SELECT count(DISTINCT product_id) FROM shop_products)
    UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders),
        (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id, placed_at, lower(trim(status)), created_at, updated_at FROM shop_orders)),
        (SELECT count(DISTINCT order_id) FROM shop_orders)
    UNION ALL SELECT 'order_lines', (SELECT count(*) FROM order_lines),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)), (SELECT count(DISTINCT order_detail_id) FROM order_lines)
    UNION ALL SELECT 'stock_ledger', (SELECT count(*) FROM stock_ledger),
        (SELECT count(*) FROM (SELECT DISTINCT log_id, product_id, order_id, change_amount, balance_after, upper(trim(reason)), note, changed_at FROM stock_ledger)),
        (SELECT count(DISTINCT log_id) FROM stock_ledger)
    UNION ALL SELECT 'business_rules', (SELECT count(*) FROM business_rules),
        (SELECT count(*) FROM (SELECT DISTINCT lower(trim(rule_key)), rule_value, description, updated_at FROM business_rules)),
        (SELECT count(DISTINCT lower(trim(rule_key))) FROM business_rules)
)
SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_kept AS BIGINT) AS rows_kept,
    CAST(rows_read - rows_kept AS BIGINT) AS duplicates_dropped, CAST(distinct_keys AS BIGINT) AS distinct_keys
FROM stats
