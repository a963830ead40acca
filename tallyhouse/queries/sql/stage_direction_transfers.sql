SELECT * EXCLUDE (layout) FROM booked_rows WHERE layout IN ('b09', 'b25')
