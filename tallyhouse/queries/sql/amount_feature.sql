SELECT entry_id, entry_id IN (SELECT entry_id FROM training_set) AS in_training,
    0.1 * (coalesce(local_amount, 0) - (SELECT avg(local_amount) FROM training_set))
        / (SELECT coalesce(nullif(stddev_pop(local_amount), 0), 1) FROM training_set)
        AS amount_feature
FROM ledger_entries
