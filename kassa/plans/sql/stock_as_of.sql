WITH {shop},
upto AS (
    SELECT product_id, sum(change_amount) AS total, count(*) AS n, max(changed_at) AS last_at
    FROM g_dist
    WHERE changed_at <= TIMESTAMPTZ '2024-06-30 23:59:59+00'
    GROUP BY product_id
)
SELECT p.product_id, CAST(coalesce(u.total, 0) AS BIGINT) AS stock_at, CAST(coalesce(u.n, 0) AS BIGINT) AS movements,
    timezone('UTC', u.last_at) AS last_change_at
FROM (SELECT DISTINCT product_id FROM p_dist) p LEFT JOIN upto u USING (product_id)
