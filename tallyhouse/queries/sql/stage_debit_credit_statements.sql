SELECT * EXCLUDE (layout)
FROM booked_rows
WHERE layout IN ('b07', 'b10', 'b11', 'b16', 'b19', 'b22')
