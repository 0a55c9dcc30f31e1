-- File states and documents of one id that are not alike, with the columns that differ.
WITH states AS (
    SELECT DISTINCT file_id AS record_id, * FROM graph_files
), documents AS (
    SELECT document_id AS record_id, *,
           total_edges.ast AS total_ast_edges, total_edges.cfg AS total_cfg_edges,
           total_edges.dfg AS total_dfg_edges, total_edges.call AS total_call_edges
    FROM metadata_docs
), compared AS (
    SELECT record_id,
           CASE WHEN d.record_id IS NULL THEN 'only_state'
                WHEN s.record_id IS NULL THEN 'only_document' ELSE 'changed' END AS difference,
           [name FOR name IN list_sort(json_keys(to_json(s)))
            IF (to_json(s) ->> name) IS DISTINCT FROM (to_json(d) ->> name)] AS fields,
           s.file_hash AS state_hash, d.file_hash AS document_hash
    FROM states s FULL JOIN documents d USING (record_id)
)
SELECT record_id, difference, if(difference = 'changed', fields, []) AS changed_fields,
       state_hash, document_hash
FROM compared
WHERE difference != 'changed' OR len(fields) > 0
