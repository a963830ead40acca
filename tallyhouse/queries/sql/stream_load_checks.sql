SELECT loaded_at::DATE AS load_date, layout, count(*) AS n_rows,
    count(date_text) - count(local_date) AS n_bad_dates,
    count(*) - count(s.category) AS n_null_categories,
    count(s.category) - count(known.category) AS n_unknown_categories
FROM statement_cells AS s LEFT JOIN category_dimension AS known ON known.category = s.category
GROUP BY ALL
