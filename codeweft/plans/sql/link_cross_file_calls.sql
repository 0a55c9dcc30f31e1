-- External calls matched by name to functions in other files of their repository.
SELECT edge_id, source_id, callee_name,
       count(DISTINCT node_id) AS candidates,
       if(candidates = 1, min(node_id), NULL) AS function_id,
       if(candidates = 1, min(f.file_id), NULL) AS function_file_id
FROM graph_edges e
LEFT JOIN graph_nodes f
  ON node_type IN ('FunctionDef', 'AsyncFunctionDef')
 AND node_name = callee_name AND f.repo_id = e.repo_id AND f.file_id <> e.file_id
WHERE edge_type = 'CALL_EXTERNAL'
GROUP BY edge_id, source_id, callee_name
