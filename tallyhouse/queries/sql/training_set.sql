SELECT entry_id, {fold: e.description} AS description, local_amount, category
FROM ledger_entries AS e
WHERE NOT {blank: category} AND e.description IS NOT NULL AND local_amount IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY category) > 1
