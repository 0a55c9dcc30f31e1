-- Each repository's first control-flow, data-flow and call edge.
SELECT e.repo_id,
       CASE WHEN starts_with(edge_type, 'CFG') THEN 'cfg'
            WHEN edge_type = 'DFG_USE' THEN 'dfg'
            WHEN contains(edge_type, 'CALL') THEN 'call' END AS family,
       edge_id, edge_type, e.file_path, source_id, target_id, code_snippet AS source_snippet
FROM graph_edges e
LEFT JOIN graph_nodes ON node_id = source_id
WHERE e.repo_id IS NOT NULL AND family IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.repo_id, family ORDER BY e.file_path NULLS LAST, edge_id) = 1
