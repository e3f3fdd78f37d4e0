WITH old AS (SELECT DISTINCT * FROM stock_ledger),
new AS (SELECT DISTINCT * FROM stock_ledger_after),
kept AS (
    SELECT old.log_id // 10000 AS block, new.log_id IS NULL AS deleted, old <> new AS edited
    FROM old LEFT JOIN new USING (log_id)
),
sizes AS (SELECT log_id // 10000 AS block, count(*) AS n FROM new GROUP BY 1)
SELECT block * 10000 AS first_log_id, block * 10000 + 9999 AS last_log_id, count(*) AS rows_before,
    coalesce(any_value(n), 0) AS rows_after,
    count(*) FILTER (WHERE edited AND NOT deleted) AS edited, count(*) FILTER (WHERE deleted) AS deleted
FROM kept LEFT JOIN sizes USING (block)
GROUP BY block
HAVING edited + deleted > 0
