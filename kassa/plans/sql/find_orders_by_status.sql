SELECT order_id, customer_id, placed_at, status, timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at
FROM shop_orders
WHERE lower(trim(status)) = 'shipped'
