WITH {shop},
cents AS (
    SELECT s.*,
        CAST(list_price_total * 100 AS BIGINT) AS s_c,
        (CAST(list_price_total * 100 AS BIGINT) - CAST(charged_amount * 100 AS BIGINT)) * 10000 AS n_c
    FROM o_summary s
)
SELECT order_id, customer_name, order_date, list_price_total, bulk_discount_amount, order_discount_rate,
    order_discount_amount,
    CAST(bulk_discount_amount + order_discount_amount AS DECIMAL(11,2)) AS total_discount,
    charged_amount,
    CAST(CASE WHEN s_c = 0 THEN 0
         ELSE sign(n_c) * sign(s_c) * ((2 * abs(n_c) + abs(s_c)) // (2 * abs(s_c))) / 10000.0 END AS DECIMAL(5,4))
        AS effective_discount_rate
FROM cents
