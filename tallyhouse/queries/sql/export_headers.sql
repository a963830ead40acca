SELECT file_id, list_transform(fields, lambda field: replace({fold: field}, ' ', '_')) AS header
FROM export_records
WHERE record_no = 0
