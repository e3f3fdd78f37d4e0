SELECT order_id, customer_id, placed_at, status, timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at
FROM shop_orders
WHERE placed_at >= TIMESTAMP '2024-12-01 00:00:00' AND placed_at < TIMESTAMP '2025-01-01 00:00:00'
