WITH {shop},
found AS (
    SELECT 'shop_orders' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'chk_orders_status' AS rule FROM o_money
        WHERE status NOT IN ('pending', 'shipped', 'delivered', 'cancelled', 'returned')
    UNION ALL SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'too_long_status' FROM o_money WHERE length(status) > 20
    UNION ALL SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'chk_orders_subtotal_non_negative' FROM o_money WHERE subtotal_amount < 0
    UNION ALL SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'chk_orders_bulk_non_negative' FROM o_money WHERE bulk_discount_amount < 0
    UNION ALL SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'chk_orders_orderdisc_non_negative' FROM o_money WHERE order_discount_amount < 0
    UNION ALL SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'chk_orders_total_non_negative' FROM o_money WHERE total_amount < 0
    UNION ALL SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'chk_orders_discount_range' FROM o_money
        WHERE order_discount_rate < 0 OR order_discount_rate >= 1
    UNION ALL SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'not_null_order_id' FROM o_money WHERE order_id IS NULL
    UNION ALL SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'not_null_customer_id' FROM o_money WHERE customer_id IS NULL
    UNION ALL SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'not_null_placed_at' FROM o_money WHERE placed_at IS NULL
    UNION ALL SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'not_null_status' FROM o_money WHERE status IS NULL
    UNION ALL SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'not_null_created_at' FROM o_money WHERE created_at IS NULL
    UNION ALL SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'not_null_updated_at' FROM o_money WHERE updated_at IS NULL
    UNION ALL SELECT 'order_lines', CAST(order_detail_id AS VARCHAR), 'chk_od_quantity_positive' FROM l_dist WHERE quantity <= 0
    UNION ALL SELECT 'order_lines', CAST(order_detail_id AS VARCHAR), 'chk_od_price_non_negative' FROM l_dist WHERE unit_price < 0
    UNION ALL SELECT 'order_lines', CAST(order_detail_id AS VARCHAR), 'chk_od_discount_range' FROM l_dist
        WHERE discount_rate < 0 OR discount_rate >= 1
    UNION ALL SELECT 'order_lines', CAST(order_detail_id AS VARCHAR), 'chk_od_returned_range' FROM l_dist
        WHERE returned_quantity < 0 OR returned_quantity > quantity
    UNION ALL SELECT 'order_lines', CAST(order_detail_id AS VARCHAR), 'chk_od_return_date_present' FROM l_dist
        WHERE (returned_quantity = 0 AND return_date IS NOT NULL) OR (returned_quantity > 0 AND return_date IS NULL)
    UNION ALL SELECT 'order_lines', CAST(order_detail_id AS VARCHAR), 'not_null_' || col FROM (
        SELECT order_detail_id, unnest([
            CASE WHEN order_detail_id IS NULL THEN 'order_detail_id' END,
            CASE WHEN order_id IS NULL THEN 'order_id' END,
            CASE WHEN product_id IS NULL THEN 'product_id' END,
            CASE WHEN quantity IS NULL THEN 'quantity' END,
            CASE WHEN unit_price IS NULL THEN 'unit_price' END,
            CASE WHEN discount_rate IS NULL THEN 'discount_rate' END,
            CASE WHEN returned_quantity IS NULL THEN 'returned_quantity' END,
            CASE WHEN created_at IS NULL THEN 'created_at' END,
            CASE WHEN updated_at IS NULL THEN 'updated_at' END]) AS col
        FROM l_dist) WHERE col IS NOT NULL
)
SELECT DISTINCT table_name, row_key, rule FROM found
