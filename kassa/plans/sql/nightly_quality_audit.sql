WITH findings AS (
    SELECT table_name, row_key, rule FROM ({sql:check_customer_product_rows})
    UNION ALL SELECT table_name, row_key, rule FROM ({sql:check_order_rows})
    UNION ALL SELECT table_name, row_key, rule FROM ({sql:check_ledger_rows})
    UNION ALL SELECT table_name, row_key, rule FROM ({sql:check_unique})
    UNION ALL SELECT table_name, row_key, rule FROM ({sql:check_foreign_keys})
    UNION ALL SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'FUTURE_ORDER' FROM ({sql:check_future_orders})
)
SELECT table_name, rule, CAST(count(*) AS BIGINT) AS violations, min(row_key) AS sample_key
FROM findings
GROUP BY table_name, rule
