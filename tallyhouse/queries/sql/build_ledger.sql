SELECT * EXCLUDE (layout) FROM booked_rows
UNION ALL
SELECT * FROM mirror_card_repayments
