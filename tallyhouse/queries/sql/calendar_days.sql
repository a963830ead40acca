SELECT DATE '2018-01-01' + n::INT AS local_date
FROM range(DATE '2022-07-01' - DATE '2018-01-01') AS t(n)
