-- Whether each file's state, nodes, edges and document agree.
WITH files AS (
    SELECT file_id FROM graph_files UNION SELECT file_id FROM graph_nodes
    UNION SELECT file_id FROM graph_edges UNION SELECT file_id FROM metadata_docs
), states AS (
    SELECT *, total_ast_edges + total_cfg_edges + total_dfg_edges + total_call_edges AS edges
    FROM graph_files QUALIFY count(*) OVER (PARTITION BY file_id) = 1
), documents AS (
    SELECT * REPLACE (claimed AS file_id), document_id = claims.file_id AS is_stable,
           total_edges.ast + total_edges.cfg + total_edges.dfg + total_edges.call AS edges
    FROM (
        SELECT *, unnest(list_distinct([document_id, file_id])) AS claimed FROM metadata_docs
    ) claims
    QUALIFY count(*) OVER (PARTITION BY claimed) = 1
), nodes AS (
    SELECT file_id, count(*) AS total, count(DISTINCT node_id) AS ids, list(file_hash) AS hashes
    FROM graph_nodes GROUP BY file_id
), edges AS (
    SELECT file_id, count(*) AS total, count(DISTINCT edge_id) AS ids, list(file_hash) AS hashes
    FROM graph_edges GROUP BY file_id
)
SELECT f.file_id,
       s.file_id IS NOT NULL AS one_source_file,
       d.file_id IS NOT NULL AS one_document,
       n.total IS NOT DISTINCT FROM n.ids AS node_ids_unique,
       e.total IS NOT DISTINCT FROM e.ids AS edge_ids_unique,
       d.is_stable IS TRUE AS stable_document_id,
       (s.parse_status = 'success' AND d.parse_status = 'success') IS TRUE AS successful_revision,
       (s.total_nodes = d.total_nodes AND s.total_nodes = coalesce(n.total, 0)) IS TRUE
           AS node_count_matches,
       (s.edges = d.edges AND s.edges = coalesce(e.total, 0)) IS TRUE AS edge_count_matches,
       list_unique(
           flatten([[nullif(s.file_hash, ''), nullif(d.file_hash, '')], n.hashes, e.hashes])
       ) = 1 AS one_current_hash,
       one_source_file AND one_document AND node_ids_unique AND edge_ids_unique
           AND stable_document_id AND successful_revision AND node_count_matches
           AND edge_count_matches AND one_current_hash AS passed
FROM files f
LEFT JOIN states s ON s.file_id = f.file_id
LEFT JOIN documents d ON d.file_id = f.file_id
LEFT JOIN nodes n ON n.file_id = f.file_id
LEFT JOIN edges e ON e.file_id = f.file_id
WHERE f.file_id IS NOT NULL
