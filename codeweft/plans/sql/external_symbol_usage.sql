-- External symbols ranked by their call sites.
SELECT target_id,
       count(DISTINCT edge_id) AS call_sites,
       count(DISTINCT source_id) AS callers,
       count(DISTINCT file_id) AS files,
       count(DISTINCT repo_id) AS repositories,
       rank() OVER (ORDER BY call_sites DESC) AS usage_rank
FROM graph_edges
WHERE edge_type = 'CALL_EXTERNAL'
GROUP BY target_id
