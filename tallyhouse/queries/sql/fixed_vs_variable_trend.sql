WITH totals AS (
    SELECT household_id, grain, date_trunc(grain, local_date)::DATE AS period_start,
        fixed_vs_variable, count(*) AS n_transactions, {cents: fsum(sgd_amount)} AS total_sgd
    FROM (SELECT *, unnest(['month', 'quarter']) AS grain FROM sgd_transactions)
    WHERE category3 = 'Expense' AND local_date IS NOT NULL AND sgd_amount IS NOT NULL
    GROUP BY ALL
)
SELECT *, total_sgd / nullif({cents: fsum(total_sgd) OVER w}, 0) AS share
FROM totals
WINDOW w AS (PARTITION BY household_id, grain, period_start)
