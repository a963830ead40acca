SELECT * EXCLUDE (layout) REPLACE ('sky&rail-plus-cc' AS bank_source, 0 - local_amount AS local_amount)
FROM booked_rows
WHERE layout = 'b05' AND category = 'Transfer' AND description LIKE '%Velmora Kartenbank%'
    AND description LIKE '%XX00VELM0417%' AND description LIKE '%9900417755%'
