WITH flows AS (
    SELECT household_id, strftime(local_date, '%Y-%m') AS month, translated_currency,
        {cents: fsum(if(category3 = 'Income', translated_amount, 0))} AS income,
        {cents: fsum(if(category3 = 'Expense', translated_amount, 0))} AS expense,
        {cents: fsum(if(category3 = 'Investment', translated_amount, 0))} AS investment,
        {cents: fsum(if(category3 = 'Capital', translated_amount, 0))} AS capital,
        {cents: fsum(if(category3 = 'Transfer', translated_amount, 0))} AS transfer,
        {cents: fsum(if(
            category3 IN ('Income', 'Expense', 'Investment', 'Capital', 'Transfer'),
            0, translated_amount
        ))} AS unclassified,
        {cents: fsum(translated_amount)} AS net_flow
    FROM stacked_transactions
    WHERE local_date IS NOT NULL AND translated_amount IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN income > 0 THEN (income + expense) / income END AS savings_rate FROM flows
