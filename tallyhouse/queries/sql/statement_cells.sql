-- Raw rows with their cells by name, their category and their date.
WITH named AS (
    SELECT *, map(names, list_resize(cells, len(names))) AS cell
    FROM statement_rows JOIN statement_layouts USING (layout) JOIN date_patterns USING (date_pattern)
), split AS (
    SELECT *, cell[date_cell] AS date_text, cell[category_cell] AS category,
        CASE WHEN regexp_full_match({fold: date_text}, shape)
            THEN regexp_extract_all(lower(date_text), '[0-9a-z]+') END AS part,
        list_transform(range(1, 13), lambda m: lower(monthname(make_date(2000, m, 1)))) AS months
    FROM named
)
SELECT * EXCLUDE (part, months), try(make_date(
    part[year_at]::INT + CASE
        WHEN len(part[year_at]) = 4 THEN 0 WHEN part[year_at] >= '69' THEN 1900 ELSE 2000 END,
    coalesce(
        TRY_CAST(part[month_at] AS INT),
        list_position(months, part[month_at]),
        list_position(list_transform(months, lambda m: m[:3]), part[month_at])
    ),
    coalesce(part[day_at]::INT, 1)
)) AS local_date
FROM split
