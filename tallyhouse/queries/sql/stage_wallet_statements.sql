SELECT * EXCLUDE (layout)
FROM booked_rows
WHERE layout IN ('b06', 'b08', 'b12', 'b13', 'b20', 'b24')
