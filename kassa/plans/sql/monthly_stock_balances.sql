WITH moments AS (
    SELECT product_id, changed_at, sum(change_amount) AS net,
        sum(greatest(change_amount, 0)) AS units_in, sum(greatest(-change_amount, 0)) AS units_out
    FROM (SELECT DISTINCT * FROM stock_ledger)
    WHERE changed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    GROUP BY product_id, changed_at
),
stocks AS (
    SELECT *, CAST(date_trunc('month', timezone('UTC', changed_at)) AS DATE) AS month,
        sum(net) OVER (PARTITION BY product_id ORDER BY changed_at) AS stock
    FROM moments
),
months AS (
    SELECT product_id, CAST(unnest(generate_series(min(month), DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
    FROM stocks GROUP BY product_id
),
bounds AS (
    SELECT *, timezone('UTC', CAST(month AS TIMESTAMP)) AS starts,
        timezone('UTC', CAST(month + INTERVAL 1 MONTH AS TIMESTAMP)) AS ends
    FROM months
)
SELECT b.product_id, b.month,
    CAST(coalesce(sum(s.net) FILTER (WHERE s.changed_at < b.starts), 0) AS BIGINT) AS opening_stock,
    CAST(coalesce(sum(s.units_in) FILTER (WHERE s.changed_at >= b.starts), 0) AS BIGINT) AS units_in,
    CAST(coalesce(sum(s.units_out) FILTER (WHERE s.changed_at >= b.starts), 0) AS BIGINT) AS units_out,
    CAST(sum(s.net) AS BIGINT) AS closing_stock,
    CAST(least(
        sum(s.net) FILTER (WHERE s.changed_at <= b.starts),
        min(s.stock) FILTER (WHERE s.changed_at >= b.starts)
    ) AS BIGINT) AS lowest_stock
FROM bounds b JOIN stocks s ON s.product_id = b.product_id AND s.changed_at < b.ends
GROUP BY b.product_id, b.month, b.starts
