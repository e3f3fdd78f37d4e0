WITH {shop},
win AS (
    SELECT CAST(TIMESTAMP '2025-01-01 00:00:00' - to_months(CAST(round(tier_window_months) AS INTEGER)) AS TIMESTAMP) AS start
    FROM rules
),
spend AS (
    SELECT s.customer_id, sum(s.net_amount) AS spend, count(*) AS n
    FROM o_summary s CROSS JOIN win
    WHERE s.placed_at >= win.start
    GROUP BY s.customer_id
)
SELECT c.customer_id, c.name, c.is_active,
    CAST(coalesce(spend.spend, 0) AS DECIMAL(20,2)) AS net_spend_in_window,
    CAST(coalesce(spend.n, 0) AS BIGINT) AS orders_in_window,
    CASE WHEN coalesce(spend.spend, 0) >= r.tier_gold_min THEN 'Gold'
         WHEN coalesce(spend.spend, 0) >= r.tier_silver_min THEN 'Silver'
         ELSE 'Bronze' END AS customer_tier
FROM c_dist c LEFT JOIN spend USING (customer_id) CROSS JOIN rules r
