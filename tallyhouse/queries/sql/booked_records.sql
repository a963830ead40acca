SELECT *
FROM ingest_statement_files
WHERE file_id IN (
    SELECT first(file_id ORDER BY loaded_at, file_id)
    FROM statement_files
    GROUP BY household_id, layout, csv_text
)
