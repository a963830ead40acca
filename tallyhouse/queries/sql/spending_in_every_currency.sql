SELECT household_id, year(local_date)::INT AS year, reporting_currency, count(*) AS n_entries,
    count(*) - count(amount) AS n_untranslated, {cents: fsum(amount)} AS total
FROM translated_entries
WHERE category3 = 'Expense' AND local_date BETWEEN '2018-01-01' AND '2022-06-30'
GROUP BY ALL
