WITH latest AS (
    SELECT DISTINCT ON (accession_number, infotable_sk) * FROM typed_infotable ORDER BY load_order DESC
)
SELECT accession_number, infotable_sk,
    list_sort([
        name FOR name IN json_keys(to_json(stored))[3:15]
        IF (to_json(stored) ->> name) IS DISTINCT FROM (to_json(latest) ->> name)
    ]) AS changed_columns,
    stored.zip_name AS old_zip_name, latest.zip_name AS new_zip_name,
    stored.value AS old_value, latest.value AS new_value,
    stored.sshprnamt AS old_sshprnamt, latest.sshprnamt AS new_sshprnamt
FROM loaded_infotable stored
JOIN latest USING (accession_number, infotable_sk)
WHERE stored.load_order <> latest.load_order AND len(changed_columns) > 0
