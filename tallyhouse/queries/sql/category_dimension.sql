SELECT category, category2, category3, fixed_vs_variable
FROM categories
WHERE category IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY category ORDER BY line_no) = 1
