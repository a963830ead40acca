SELECT 'statement_rows' AS source, row_id AS record_id, 'category' AS column_name, household_id
FROM statement_cells
WHERE layout IN ('b02', 'b04', 'b05', 'b16', 'b22', 'b23') AND category IS NULL
UNION
SELECT 'ledger_entries', entry_id, 'local_amount', household_id
FROM ledger_entries WHERE local_amount IS NULL
UNION
SELECT 'ledger_entries', entry_id, lower(translated_currency) || '_amount', household_id
FROM stacked_transactions WHERE translated_amount IS NULL
UNION
SELECT sheet, snapshot_id, 'sgd_market', household_id FROM valued_positions WHERE sgd_market IS NULL
