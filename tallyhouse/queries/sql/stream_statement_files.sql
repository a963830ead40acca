WITH statement_rows AS (
    SELECT row_number() OVER () AS row_id, household_id, layout, cells
    FROM ingest_statement_files
    WHERE file_id IN (SELECT min(file_id) FROM statement_files GROUP BY household_id, layout, csv_text)
)
SELECT household_id, bank_source, local_currency, count(*) AS n_entries,
    {cents: fsum(local_amount)} AS local_total, max(local_date) AS last_date
FROM ({whole: build_ledger})
GROUP BY ALL
