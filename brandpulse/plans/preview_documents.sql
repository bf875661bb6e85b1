-- The ten documents stored first.
SELECT doc_id, doc FROM doc_store ORDER BY doc_id LIMIT 10
