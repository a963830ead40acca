SELECT * EXCLUDE (layout) FROM booked_rows WHERE layout IN ('b01', 'b02', 'b03', 'b04')
