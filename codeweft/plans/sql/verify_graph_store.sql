-- Totals, repeated ids and open placeholders of the whole graph.
WITH totals AS (
    SELECT (SELECT count(*) FROM graph_files) AS source_files,
           count(*) AS total_nodes,
           count(DISTINCT node_id) AS distinct_node_ids,
           (SELECT count(*) FROM (SELECT 1 FROM graph_nodes GROUP BY node_id HAVING count(*) > 1))
               AS duplicate_node_ids,
           (SELECT count(*) FROM graph_edges) AS total_edges,
           (SELECT count(DISTINCT edge_id) FROM graph_edges) AS distinct_edge_ids,
           (SELECT count(*) FROM (SELECT 1 FROM graph_edges GROUP BY edge_id HAVING count(*) > 1))
               AS duplicate_edge_ids,
           count(*) FILTER (is_placeholder) AS unresolved_internal_placeholders
    FROM graph_nodes
    WHERE is_external IS NOT TRUE
)
SELECT *, duplicate_node_ids + duplicate_edge_ids + unresolved_internal_placeholders = 0 AS passed
FROM totals
