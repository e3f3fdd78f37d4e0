WITH accounts AS (
    SELECT customer_id, min(customer_id) OVER same AS survivor_id, count(*) OVER same AS n
    FROM (SELECT DISTINCT customer_id, strip_accents(lower(email)) AS e FROM shop_customers WHERE email LIKE '%_@_%._%')
    WINDOW same AS (PARTITION BY e)
),
graded AS (
    SELECT a.customer_id, a.survivor_id, t.customer_tier AS old_tier,
        sum(t.net_spend_in_window) OVER (PARTITION BY a.survivor_id) AS spend
    FROM accounts a JOIN ({sql:customer_tiers}) t USING (customer_id)
    WHERE a.n > 1
)
SELECT customer_id, survivor_id,
    CASE WHEN customer_id = survivor_id THEN 0
         ELSE (SELECT count(*) FROM shop_orders o WHERE o.customer_id = g.customer_id) END AS orders_moved,
    old_tier, CAST(spend AS DECIMAL(20,2)) AS merged_net_spend,
    CASE WHEN spend >= (SELECT max(rule_value) FROM business_rules WHERE lower(trim(rule_key)) = 'tier_gold_min') THEN 'Gold'
         WHEN spend >= (SELECT max(rule_value) FROM business_rules WHERE lower(trim(rule_key)) = 'tier_silver_min') THEN 'Silver'
         ELSE 'Bronze' END AS merged_tier
FROM graded g
