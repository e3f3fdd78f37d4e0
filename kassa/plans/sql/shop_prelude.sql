rule_rows AS (
    SELECT lower(trim(rule_key)) AS rule_key, rule_value, description, updated_at FROM business_rules
),
rules AS (
    SELECT
        max(rule_value) FILTER (WHERE rule_key = 'tier_window_months') AS tier_window_months,
        max(rule_value) FILTER (WHERE rule_key = 'tier_gold_min') AS tier_gold_min,
        max(rule_value) FILTER (WHERE rule_key = 'tier_silver_min') AS tier_silver_min,
        max(rule_value) FILTER (WHERE rule_key = 'bulk_t1_min_units') AS bulk_t1_min_units,
        max(rule_value) FILTER (WHERE rule_key = 'bulk_t1_rate') AS bulk_t1_rate,
        max(rule_value) FILTER (WHERE rule_key = 'bulk_t2_min_units') AS bulk_t2_min_units,
        max(rule_value) FILTER (WHERE rule_key = 'bulk_t2_rate') AS bulk_t2_rate,
        max(rule_value) FILTER (WHERE rule_key = 'bulk_t3_min_units') AS bulk_t3_min_units,
        max(rule_value) FILTER (WHERE rule_key = 'bulk_t3_rate') AS bulk_t3_rate,
        max(rule_value) FILTER (WHERE rule_key = 'spend_t1_min') AS spend_t1_min,
        max(rule_value) FILTER (WHERE rule_key = 'spend_t1_rate') AS spend_t1_rate,
        max(rule_value) FILTER (WHERE rule_key = 'spend_t2_min') AS spend_t2_min,
        max(rule_value) FILTER (WHERE rule_key = 'spend_t2_rate') AS spend_t2_rate,
        max(rule_value) FILTER (WHERE rule_key = 'replenishment_buffer_multiplier') AS restock_multiplier
    FROM rule_rows
),
c_dist AS (SELECT DISTINCT * FROM shop_customers),
p_dist AS (SELECT DISTINCT * FROM shop_products),
l_dist AS (SELECT DISTINCT * FROM order_lines),
g_dist AS (SELECT DISTINCT * FROM stock_ledger),
o_norm AS (
    SELECT order_id, customer_id, placed_at, lower(trim(status)) AS status, created_at, updated_at FROM shop_orders
),
l_rated AS (
    SELECT l.*,
        CAST(CASE
            WHEN l.discount_rate IS NOT NULL AND l.discount_rate <> 0 THEN l.discount_rate
            WHEN l.quantity >= r.bulk_t3_min_units THEN r.bulk_t3_rate
            WHEN l.quantity >= r.bulk_t2_min_units THEN r.bulk_t2_rate
            WHEN l.quantity >= r.bulk_t1_min_units THEN r.bulk_t1_rate
            ELSE 0 END AS DECIMAL(5,4)) AS line_rate
    FROM l_dist l CROSS JOIN rules r
),
l_totals AS (
    SELECT order_id,
        count(*) AS n_lines,
        sum(quantity) AS units,
        sum(returned_quantity) AS units_ret,
        sum(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS sub,
        sum(round(CAST(quantity AS DECIMAL(10,0)) * unit_price * (1 - line_rate), 2)) AS after_bulk,
        sum(round(CAST(returned_quantity AS DECIMAL(10,0)) * unit_price * (1 - line_rate), 2)) AS back
    FROM l_rated GROUP BY order_id
),
o_priced AS (
    SELECT o.*,
        coalesce(t.n_lines, 0) AS n_lines,
        coalesce(t.units, 0) AS units,
        coalesce(t.units_ret, 0) AS units_ret,
        CAST(coalesce(t.sub, 0) AS DECIMAL(18,2)) AS sub,
        CAST(coalesce(t.after_bulk, 0) AS DECIMAL(18,2)) AS after_bulk,
        CAST(coalesce(t.back, 0) AS DECIMAL(18,2)) AS back,
        CAST(CASE
            WHEN coalesce(t.after_bulk, 0) >= r.spend_t2_min THEN r.spend_t2_rate
            WHEN coalesce(t.after_bulk, 0) >= r.spend_t1_min THEN r.spend_t1_rate
            ELSE 0 END AS DECIMAL(5,4)) AS orate
    FROM o_norm o LEFT JOIN l_totals t USING (order_id) CROSS JOIN rules r
),
o_money AS (
    SELECT *,
        CAST(sub AS DECIMAL(10,2)) AS subtotal_amount,
        CAST(sub - after_bulk AS DECIMAL(10,2)) AS bulk_discount_amount,
        orate AS order_discount_rate,
        CAST(round(after_bulk * orate, 2) AS DECIMAL(10,2)) AS order_discount_amount,
        CAST(round(after_bulk * (1 - orate), 2) AS DECIMAL(10,2)) AS total_amount
    FROM o_priced
),
o_summary AS (
    SELECT o.order_id, o.customer_id, c.name AS customer_name, c.is_active AS customer_is_active,
        CAST(o.placed_at AS DATE) AS order_date, o.status,
        o.subtotal_amount AS list_price_total, o.bulk_discount_amount, o.order_discount_rate,
        o.order_discount_amount, o.total_amount AS charged_amount,
        CAST(o.n_lines AS BIGINT) AS number_of_lines, CAST(o.units AS BIGINT) AS units_ordered,
        CAST(o.units_ret AS BIGINT) AS units_returned,
        CAST(round(o.back * (1 - o.order_discount_rate), 2) AS DECIMAL(10,2)) AS refunded_amount,
        CAST(round(o.total_amount - o.back * (1 - o.order_discount_rate), 2) AS DECIMAL(10,2)) AS net_amount,
        o.placed_at
    FROM o_money o JOIN c_dist c ON c.customer_id = o.customer_id
    WHERE o.status <> 'cancelled'
),
