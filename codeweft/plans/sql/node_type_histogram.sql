-- Each repository's fifteen most frequent node types.
WITH counts AS (
    SELECT repo_id, node_type, count(DISTINCT node_id) AS nodes
    FROM graph_nodes
    WHERE repo_id IS NOT NULL AND node_type IS NOT NULL
    GROUP BY ALL
)
SELECT repo_id,
       row_number() OVER (PARTITION BY repo_id ORDER BY nodes DESC, node_type)::INT AS type_rank,
       node_type,
       nodes,
       nodes / sum(nodes) OVER (PARTITION BY repo_id) AS share
FROM counts
QUALIFY type_rank <= 15
