SELECT DISTINCT log_id, product_id, order_id, change_amount, balance_after, reason, note, timezone('UTC', changed_at) AS changed_at
FROM stock_ledger
WHERE product_id IN (1, 2, 3)
  AND changed_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND changed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
