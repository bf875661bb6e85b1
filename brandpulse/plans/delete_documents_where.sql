-- The documents left after deleting those whose top-level lang is the string 'und'.
SELECT doc_id, stored_at, doc FROM doc_store
WHERE NOT coalesce(
    CASE WHEN NOT json_valid(doc) THEN false
         WHEN json_type(doc) <> 'OBJECT' THEN false
         WHEN json_type(doc, '$.lang') = 'VARCHAR' THEN json_extract_string(doc, '$.lang') = 'und' END,
    false)
