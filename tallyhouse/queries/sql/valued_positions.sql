WITH snapshots AS (
    SELECT * FROM stage_plain_positions
    UNION ALL BY NAME SELECT 'priced_holdings' AS sheet, * FROM stage_priced_positions
    UNION ALL BY NAME SELECT 'lending_holdings' AS sheet, * FROM stage_lending_positions
    UNION ALL BY NAME SELECT 'dual_holdings' AS sheet, * FROM allocate_dual_currency_cost
), in_sgd AS (
    SELECT sheet, snapshot_id, household_id, investment_source, s.local_date, local_currency_market,
        local_market, 'SGD' AS sgd_currency_market, hkd_base, usd_base, sgd_base,
        local_market / nullif(CASE local_currency_market
            WHEN 'HKD' THEN h.exchange_rate WHEN 'USD' THEN u.exchange_rate ELSE 1
        END, 0) AS sgd_market,
        hkd_base / nullif(h.exchange_rate, 0) AS hkd_base_in_sgd,
        usd_base / nullif(u.exchange_rate, 0) AS usd_base_in_sgd,
        coalesce(is_redeemed, false) AS is_redeemed
    FROM snapshots AS s
    LEFT JOIN sgd_daily_rates AS h ON h.local_date = s.local_date AND h.currency = 'HKD'
    LEFT JOIN sgd_daily_rates AS u ON u.local_date = s.local_date AND u.currency = 'USD'
), costed AS (
    SELECT *, coalesce(CASE local_currency_market
        WHEN 'HKD' THEN hkd_base_in_sgd WHEN 'USD' THEN usd_base_in_sgd ELSE sgd_base
    END, 0) AS cost
    FROM in_sgd
)
SELECT * EXCLUDE (cost), if(is_redeemed, 0, coalesce(sgd_market, 0) - cost) AS sgd_invm_gain_loss,
    if(is_redeemed, 0, cost - coalesce(sgd_base, 0)) AS sgd_fx_gain_loss
FROM costed
