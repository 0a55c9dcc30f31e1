-- Counts, repeats and hashes of each file's stored nodes and edges.
WITH elements AS (
    SELECT file_id, file_hash, node_id, count(*) OVER (PARTITION BY node_id) AS copies
    FROM graph_nodes
    UNION ALL BY NAME
    SELECT file_id, file_hash, edge_id, count(*) OVER (PARTITION BY edge_id) AS copies
    FROM graph_edges
)
SELECT file_id,
       count(node_id) AS nodes,
       count(DISTINCT node_id) AS distinct_node_ids,
       count(DISTINCT node_id) FILTER (copies > 1) AS duplicate_node_ids,
       nodes - distinct_node_ids AS duplicate_node_records,
       list_sort(list_distinct(list(if(node_id IS NULL, NULL, file_hash)))) AS node_file_hashes,
       count(edge_id) AS edges,
       count(DISTINCT edge_id) AS distinct_edge_ids,
       count(DISTINCT edge_id) FILTER (copies > 1) AS duplicate_edge_ids,
       edges - distinct_edge_ids AS duplicate_edge_records,
       list_sort(list_distinct(list(if(edge_id IS NULL, NULL, file_hash)))) AS edge_file_hashes
FROM elements
WHERE file_id IS NOT NULL
GROUP BY file_id
