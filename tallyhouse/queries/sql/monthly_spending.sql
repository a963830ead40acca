SELECT * EXCLUDE (n_transactions) FROM stream_monthly_spending
