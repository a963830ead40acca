WITH statement_rows AS (
    SELECT struct_pack(file_id, record_no) AS row_id, household_id, layout, cells
    FROM booked_records
)
SELECT unnest(row_id), * EXCLUDE (row_id) FROM ({whole: build_ledger})
