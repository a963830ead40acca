-- The rate cells of the accepted lines of the hand-kept sheet.
WITH single_cells AS (
    SELECT line_no, cells[24] AS date_text, unnest(list_resize(cells, 31)[25:]) AS text,
        unnest(['HKD', 'USD', 'EUR', 'MYR', 'HUF', 'CHF', 'GBP']) AS currency
    FROM sgd_rate_sheet
    WHERE line_no > 2
), parsed AS (
    SELECT *, {day: date_text} AS local_date, {number: text} AS sgd_per_unit FROM single_cells
)
SELECT line_no, local_date, currency, sgd_per_unit
FROM parsed
WHERE date_text IS NULL OR local_date IS NOT NULL
QUALIFY bool_and(text IS NULL OR sgd_per_unit IS NOT NULL) OVER (PARTITION BY line_no)
