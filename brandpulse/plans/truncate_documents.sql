-- An emptied document collection.
SELECT doc_id, stored_at, doc FROM doc_store WHERE false
