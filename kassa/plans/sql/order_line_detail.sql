WITH {shop}
SELECT l.order_detail_id, l.order_id, CAST(o.placed_at AS DATE) AS order_date, l.product_id,
    p.name AS product_name, p.category, l.quantity, l.unit_price,
    CAST(round(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price, 2) AS DECIMAL(20,2)) AS line_list_price,
    l.line_rate AS bulk_discount_rate,
    CAST(round(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * l.line_rate, 2) AS DECIMAL(20,2)) AS bulk_discount_amount,
    CAST(round(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (1 - l.line_rate), 2) AS DECIMAL(20,2)) AS line_after_bulk,
    l.returned_quantity, l.return_date
FROM l_rated l
JOIN o_norm o ON o.order_id = l.order_id
JOIN p_dist p ON p.product_id = l.product_id
