WITH moments AS (
    SELECT product_id, changed_at, sum(change_amount) AS change
    FROM (SELECT DISTINCT * FROM stock_ledger)
    WHERE product_id IS NOT NULL AND changed_at IS NOT NULL
    GROUP BY product_id, changed_at
),
balances AS (
    SELECT product_id, changed_at, sum(change) OVER (PARTITION BY product_id ORDER BY changed_at) AS stock FROM moments
),
starts AS (
    SELECT *, stock <= 0 AND coalesce(lag(stock) OVER (PARTITION BY product_id ORDER BY changed_at), 1) > 0 AS starts
    FROM balances
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY product_id ORDER BY changed_at) AS period FROM starts
),
periods AS (
    SELECT product_id,
        min(changed_at) AS started_at,
        min(changed_at) FILTER (stock > 0) AS ended_at,
        min(stock) FILTER (stock <= 0) AS lowest_stock
    FROM numbered WHERE period > 0 GROUP BY product_id, period
),
asked AS (
    SELECT b.product_id, b.quantity, r.received_at FROM ({sql:parse_order_baskets}) b JOIN order_requests r USING (seq)
    WHERE b.quantity > 0
)
SELECT p.product_id, timezone('UTC', p.started_at) AS started_at, timezone('UTC', p.ended_at) AS ended_at,
    CAST(p.lowest_stock AS BIGINT) AS lowest_stock, count(a.quantity) AS requests, coalesce(sum(a.quantity), 0) AS units_asked
FROM periods p
LEFT JOIN asked a ON a.product_id = p.product_id AND a.received_at >= p.started_at
    AND (p.ended_at IS NULL OR a.received_at < p.ended_at)
GROUP BY ALL
