SELECT order_id, placed_at, 'FUTURE_ORDER' AS error_code
FROM shop_orders
WHERE placed_at > TIMESTAMP '2025-01-01 00:00:00'
