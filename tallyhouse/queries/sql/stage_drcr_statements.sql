SELECT * EXCLUDE (layout) FROM booked_rows WHERE layout = 'b21'
