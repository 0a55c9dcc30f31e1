-- Each repository's edges by type and family.
SELECT repo_id,
       edge_type,
       CASE WHEN edge_type = 'AST_CHILD' THEN 'ast'
            WHEN starts_with(edge_type, 'CFG') THEN 'cfg'
            WHEN edge_type = 'DFG_USE' THEN 'dfg'
            WHEN contains(edge_type, 'CALL') THEN 'call'
            ELSE 'other' END AS family,
       count(DISTINCT edge_id) AS edges,
       count(DISTINCT file_id) AS files,
       edges / sum(edges) OVER (PARTITION BY repo_id) AS share
FROM graph_edges
WHERE repo_id IS NOT NULL AND edge_type IS NOT NULL
GROUP BY repo_id, edge_type
