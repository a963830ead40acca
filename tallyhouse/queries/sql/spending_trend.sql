WITH spent AS (
    SELECT household_id, last_day(local_date) AS month_end, {cents: fsum(sgd_amount)} AS total
    FROM sgd_transactions
    WHERE category3 = 'Expense' AND sgd_amount IS NOT NULL
        AND local_date BETWEEN '2018-01-01' AND '2022-06-30'
    GROUP BY ALL
), months AS (
    SELECT DISTINCT household_id, last_day(local_date) AS month_end
    FROM spent JOIN calendar_days ON local_date >= spent.month_end
), gapless AS (
    SELECT household_id, strftime(month_end, '%Y-%m') AS month, coalesce(total, 0) AS total_sgd
    FROM months LEFT JOIN spent USING (household_id, month_end)
)
SELECT *, {cents: total_sgd - lag(total_sgd) OVER w} AS change_on_month,
    {cents: total_sgd - lag(total_sgd, 12) OVER w} AS change_on_year,
    CASE WHEN row_number() OVER w >= 12 THEN fsum(total_sgd) OVER (w ROWS 11 PRECEDING) / 12 END
        AS average_12_months
FROM gapless
WINDOW w AS (PARTITION BY household_id ORDER BY month)
