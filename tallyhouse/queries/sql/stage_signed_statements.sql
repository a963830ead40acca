SELECT * EXCLUDE (layout) FROM booked_rows WHERE layout IN ('b05', 'b15', 'b17', 'b18', 'b23')
