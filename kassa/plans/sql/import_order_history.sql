WITH {shop}
SELECT order_id, customer_id, placed_at, status, subtotal_amount, bulk_discount_amount,
    order_discount_rate, order_discount_amount, total_amount
FROM o_money
