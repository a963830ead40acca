SELECT d.local_date, isodow(d.local_date) AS day_of_week_iso, day(d.local_date) AS day_of_month,
    dayofyear(d.local_date) AS day_of_year, week(d.local_date) AS iso_week_of_year,
    count(entry_id) AS n_transactions, count(DISTINCT household_id) AS n_households,
    {cents: coalesce(fsum(sgd_amount), 0)} AS total_sgd
FROM calendar_days AS d
LEFT JOIN sgd_transactions AS t
    ON t.local_date = d.local_date AND category3 = 'Expense' AND sgd_amount IS NOT NULL
GROUP BY ALL
