SELECT order_id, customer_id, placed_at, status, timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at
FROM shop_orders
WHERE customer_id = 1
  AND placed_at >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 3 MONTH
  AND placed_at <= TIMESTAMP '2025-01-01 00:00:00'
