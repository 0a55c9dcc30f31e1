-- Identities that are on more than one row of either store.
SELECT kind, element_id, count(*) AS copies, count(*) - 1 AS surplus
FROM (
    SELECT 'node' AS kind, node_id AS element_id FROM graph_nodes
    UNION ALL SELECT 'edge', edge_id FROM graph_edges
    UNION ALL SELECT 'file', file_id FROM graph_files
    UNION ALL SELECT 'document', file_id FROM metadata_docs WHERE file_id IS NOT NULL
)
GROUP BY kind, element_id
HAVING count(*) > 1
