-- Every CSV record of every export, numbered from 0 for the header.
WITH texts AS (
    SELECT file_id, household_id, layout,
        regexp_extract_all(ltrim(csv_text, chr(65279)), '("[^"]*"|[^"\n])+') AS lines
    FROM statement_files
), records AS (
    SELECT * EXCLUDE (lines), list_filter(lines, lambda line: line != chr(13)) AS kept FROM texts
), numbered AS (
    SELECT * EXCLUDE (kept), (generate_subscripts(kept, 1) - 1)::INT AS record_no,
        regexp_replace(unnest(kept), '\r$', '') AS record
    FROM records
)
SELECT * EXCLUDE (record), list_transform(
    regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1),
    lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
) AS fields
FROM numbered
