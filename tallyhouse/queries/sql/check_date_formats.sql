SELECT row_id, household_id, layout, 'INVALID_DATE_FORMAT' AS validation_error,
    date_text AS actual_value, date_pattern AS expected_format, cells
FROM statement_cells
WHERE date_text IS NOT NULL AND local_date IS NULL
