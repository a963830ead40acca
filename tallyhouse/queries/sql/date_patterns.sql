-- What a date looks like in each pattern, and which of its parts are the year, month and day.
SELECT * FROM (VALUES
    ('d/M/yyyy', '\d\d?/\d\d?/\d\d\d\d', 3, 2, 1),
    ('d.M.yyyy', '\d\d?[.]\d\d?[.]\d\d\d\d', 3, 2, 1),
    ('d-M-yyyy', '\d\d?-\d\d?-\d\d\d\d', 3, 2, 1),
    ('M/d/yyyy', '\d\d?/\d\d?/\d\d\d\d', 3, 1, 2),
    ('d-MMM-yy', '\d\d?-[a-z]+-\d\d', 3, 2, 1),
    ('MMM d, yyyy', '[a-z]+ \d\d?, \d\d\d\d', 3, 1, 2),
    ('d/M/yyyy H:m', '\d\d?/\d\d?/\d\d\d\d ([01]?\d|2[0-3]):[0-5]?\d', 3, 2, 1),
    ('yyyy-M-d H:m:s', '\d\d\d\d-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d', 1, 2, 3),
    ('yyyy-M', '\d\d\d\d-\d\d?', 1, 2, NULL)
) AS t(date_pattern, shape, year_at, month_at, day_at)
