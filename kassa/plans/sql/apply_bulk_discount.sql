WITH {shop}
SELECT l.order_detail_id, l.quantity, l.line_rate AS discount_rate,
    CASE WHEN l.discount_rate IS NOT NULL AND l.discount_rate <> 0 THEN 'MANUAL'
         WHEN l.line_rate <> 0 THEN 'BAND'
         ELSE 'NONE' END AS rate_source
FROM l_rated l
