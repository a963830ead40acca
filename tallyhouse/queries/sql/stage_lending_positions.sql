SELECT snapshot_id, household_id, investment AS investment_source,
    {day: snapshot_date} AS local_date, 'SGD' AS local_currency_market,
    coalesce({number: acc_balance_sgd}, 0) + coalesce({number: outstanding_principle_sgd}, 0)
        + coalesce({number: expected_returns_sgd}, 0) AS local_market,
    {number: principal_sgd} AS sgd_base, {flag: is_redeemed} AS is_redeemed
FROM lending_holdings
WHERE local_date >= '2020-01-10' AND (sgd_base IS NOT NULL OR principal_sgd IS NULL)
