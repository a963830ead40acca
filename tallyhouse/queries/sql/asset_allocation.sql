SELECT *, sgd_balance / nullif({cents: fsum(sgd_balance) OVER w}, 0) + 0.0 AS share
FROM (
    SELECT household_id, local_date, account_type, {cents: fsum(sgd_balance)} AS sgd_balance
    FROM sgd_consolidated_balances
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY household_id, local_date)
