"""DuckDB reference queries for the expected output of the storage jobs."""

FULL_LEDGER = "SELECT * FROM ledger"

BATCH_SUMMARY = """
SELECT batch_id, count(*) AS row_count, min(ledger_seq) AS first_ledger_seq,
       max(ledger_seq) AS last_ledger_seq
FROM ledger GROUP BY batch_id
"""

UNSTORED_BATCHES = f"SELECT *, 0::BIGINT AS stored_rows FROM ({BATCH_SUMMARY})"

MONTHLY_SUMMARY = """
SELECT date_trunc('month', ts)::DATE AS month_start, count(*) AS row_count,
       count(DISTINCT batch_id) AS batch_count, min(ledger_seq) AS first_ledger_seq,
       max(ledger_seq) AS last_ledger_seq, coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM ledger GROUP BY ALL
"""

DAILY_FEE_TOTALS = """
SELECT ts::DATE AS work_date, department, fee_type, count(*) AS line_count,
       sum(quantity)::BIGINT AS total_quantity, max(batch_id) AS last_batch_id
FROM ledger
WHERE ts IS NOT NULL AND department IS NOT NULL AND fee_type IS NOT NULL AND quantity >= 1
GROUP BY ALL
"""
