WITH latest AS (
    SELECT v.*, d.local_date AS month_end
    FROM valued_positions AS v JOIN calendar_days AS d ON v.local_date <= d.local_date
    WHERE d.local_date = last_day(d.local_date)
    QUALIFY row_number() OVER (
        PARTITION BY household_id, investment_source, local_currency_market, d.local_date
        ORDER BY v.local_date DESC, sheet DESC, snapshot_id DESC
    ) = 1
), totals AS (
    SELECT household_id, month_end, count(*) AS n_positions,
        {cents: fsum(coalesce(sgd_market, 0))} AS sgd_market,
        {cents: fsum(coalesce(sgd_base, 0))} AS sgd_base, max(month_end - local_date)::INT AS age
    FROM latest
    WHERE NOT is_redeemed
    GROUP BY ALL
)
SELECT * EXCLUDE (age), sgd_market / nullif(sgd_base, 0) AS value_to_cost, age AS max_age_days
FROM totals
