WITH ledger_entries AS (
    SELECT row_id AS entry_id, * FROM build_ledger
)
SELECT 'monthly_spending' AS report, household_id,
    row_number() OVER (
        PARTITION BY household_id
        ORDER BY month DESC NULLS LAST, total_sgd DESC NULLS LAST, category2 NULLS FIRST
    ) AS position,
    month AS period, category2 AS name, total_sgd AS amount_sgd,
    NULL::DOUBLE AS investment_gain_loss, NULL::DOUBLE AS fx_gain_loss
FROM ({whole: monthly_spending})
UNION ALL
SELECT 'investment_summary', household_id,
    row_number() OVER (PARTITION BY household_id ORDER BY source_name NULLS FIRST),
    NULL, source_name, current_value_sgd, investment_gain_loss, fx_gain_loss
FROM investment_summary
UNION ALL
SELECT 'net_worth', household_id, row_number() OVER (PARTITION BY household_id ORDER BY local_date),
    local_date::VARCHAR, NULL, total_net_worth_sgd, NULL, NULL
FROM ({whole: net_worth})
