WITH rebuilt AS (
    WITH statement_rows AS (SELECT * FROM apply_cell_edits) SELECT * FROM ({whole: build_ledger})
)
SELECT *, 'insert' AS change FROM rebuilt ANTI JOIN build_ledger USING (row_id, bank_source)
UNION ALL
SELECT *, 'delete' FROM build_ledger ANTI JOIN rebuilt USING (row_id, bank_source)
UNION ALL
SELECT *, 'update'
FROM (SELECT * FROM rebuilt EXCEPT SELECT * FROM build_ledger)
SEMI JOIN build_ledger USING (row_id, bank_source)
