SELECT {fold: e.description} AS description, count(*) AS approx_count,
    (sum(count(*)) OVER ())::BIGINT AS n_unlabelled
FROM ledger_entries AS e
WHERE {blank: category} AND NOT {blank: e.description}
GROUP BY 1
QUALIFY approx_count >= 0.002::DOUBLE * n_unlabelled
