-- Totals and line counts per registered tenant and month, zero-filled over the dated span.
WITH m AS (
  SELECT l.*, CAST(date_trunc('month', txn_date) AS DATE) AS month_start FROM ledger_lines l
  WHERE client_id IN (SELECT client_id FROM tenants) AND txn_date IS NOT NULL),
months AS (
  SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start FROM m),
lines AS (
  SELECT client_id, month_start, parent_account, NULLIF(sub_account, '') s, NULLIF(child_account, '') c,
         SUM(COALESCE(actual, 0)) a, SUM(COALESCE(budget_amount, 0)) b
  FROM m GROUP BY ALL),
agg AS (SELECT client_id, month_start, SUM(a) a, SUM(b) b, COUNT(*) n FROM lines GROUP BY ALL)
SELECT t.client_id, mo.month_start,
       CAST(COALESCE(agg.a, 0) AS DECIMAL(28,2)) AS total_actual,
       CAST(COALESCE(agg.b, 0) AS DECIMAL(28,2)) AS total_budget,
       COALESCE(agg.n, 0) AS line_count
FROM tenants t CROSS JOIN months mo
LEFT JOIN agg ON agg.client_id = t.client_id AND agg.month_start = mo.month_start
