WITH {shop}
SELECT rule_key, rule_value
FROM rule_rows
WHERE rule_key IN ('tier_window_months', 'tier_gold_min', 'tier_silver_min', 'bulk_t1_min_units', 'bulk_t1_rate',
    'bulk_t2_min_units', 'bulk_t2_rate', 'bulk_t3_min_units', 'bulk_t3_rate', 'spend_t1_min', 'spend_t1_rate',
    'spend_t2_min', 'spend_t2_rate', 'replenishment_buffer_multiplier')
