SELECT DISTINCT *
FROM typed_othermanager2
QUALIFY zip_name = first(zip_name) OVER (PARTITION BY accession_number ORDER BY load_order)
