SELECT s.household_id, s.local_currency, count(*) AS n_transactions,
    {cents: fsum(s.local_amount)} AS local_total, {cents: fsum(sgd_amount)} AS sgd_total,
    {cents: fsum(eur_amount)} AS eur_total, count(*) - count(sgd_amount) AS n_without_sgd,
    count(*) - count(eur_amount) AS n_without_eur
FROM sgd_transactions AS s JOIN eur_transactions USING (entry_id)
GROUP BY ALL
