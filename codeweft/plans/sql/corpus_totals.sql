-- Reported graph sizes per repository and for the whole corpus.
WITH documents AS (
    SELECT *, coalesce(repo_id, '') AS repo, parse_status = 'success' AS parsed FROM metadata_docs
)
SELECT if(grouping(repo) = 1, 'corpus', 'repository') AS level,
       coalesce(repo, '') AS repo_id,
       count(*) AS documents,
       count(*) FILTER (parse_status = 'error') AS failed,
       coalesce(sum(file_size_bytes) FILTER (parsed), 0)::BIGINT AS total_bytes,
       coalesce(sum(total_nodes) FILTER (parsed), 0)::BIGINT AS nodes,
       coalesce(sum(total_edges.ast) FILTER (parsed), 0)::BIGINT AS ast_edges,
       coalesce(sum(total_edges.cfg) FILTER (parsed), 0)::BIGINT AS cfg_edges,
       coalesce(sum(total_edges.dfg) FILTER (parsed), 0)::BIGINT AS dfg_edges,
       coalesce(sum(total_edges.call) FILTER (parsed), 0)::BIGINT AS call_edges,
       ast_edges + cfg_edges + dfg_edges + call_edges AS edges
FROM documents
GROUP BY ROLLUP (repo)
