WITH {shop}
SELECT rule_key,
    CAST(CASE WHEN rule_key = 'tier_gold_min' THEN 200 ELSE rule_value END AS DECIMAL(12,4)) AS rule_value,
    description,
    timezone('UTC', CASE WHEN rule_key = 'tier_gold_min' AND rule_value <> 200 THEN TIMESTAMPTZ '2025-01-01 00:00:00+00'
         ELSE updated_at END) AS updated_at
FROM rule_rows
