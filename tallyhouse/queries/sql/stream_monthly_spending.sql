SELECT household_id, strftime(local_date, '%Y-%m') AS month, category2, count(*) AS n_transactions,
    {cents: fsum(sgd_amount)} AS total_sgd
FROM sgd_transactions
WHERE category3 = 'Expense'
GROUP BY ALL
