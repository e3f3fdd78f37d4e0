WITH {shop}
SELECT order_id, customer_id, customer_name, customer_is_active, order_date, status, list_price_total,
    bulk_discount_amount, order_discount_rate, order_discount_amount, charged_amount, number_of_lines,
    units_ordered, units_returned, refunded_amount, net_amount
FROM o_summary
