SELECT household_id, (3 - bit_count(grouping(category3, category2, category)))::INT AS depth,
    category3, category2, category, count(*) AS n_transactions, {cents: fsum(sgd_amount)} AS total_sgd
FROM sgd_transactions
GROUP BY household_id, ROLLUP (category3, category2, category)
