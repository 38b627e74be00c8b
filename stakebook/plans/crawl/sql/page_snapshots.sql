SELECT save_path, page_id, url, fetched_at, count(*) OVER (PARTITION BY save_path) AS fetches,
    strlen(html) AS size_bytes, sha256(html) AS sha256
FROM index_pages
WHERE html IS NOT NULL AND save_path <> ''
QUALIFY row_number() OVER (PARTITION BY save_path ORDER BY fetched_at DESC, page_id DESC) = 1
