-- Unused symbols, open placeholders and edges with a missing end.
SELECT if(n.is_external, 'orphan_symbol', 'open_placeholder') AS finding,
       node_id AS element_id, n.file_id, count(DISTINCT edge_id) AS touching_edges
FROM graph_nodes n
LEFT JOIN (SELECT edge_id, unnest([source_id, target_id]) AS node_id FROM graph_edges) USING (node_id)
WHERE n.is_external OR is_placeholder
GROUP BY ALL
HAVING finding = 'open_placeholder' OR touching_edges = 0
UNION
SELECT 'missing_source', edge_id, file_id, NULL
FROM graph_edges WHERE source_id NOT IN (SELECT node_id FROM graph_nodes)
UNION
SELECT 'missing_target', edge_id, file_id, NULL
FROM graph_edges WHERE target_id NOT IN (SELECT node_id FROM graph_nodes)
