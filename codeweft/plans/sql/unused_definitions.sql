-- Assigned names from which no data-flow edge starts.
SELECT DISTINCT node_id, repo_id, file_path, line_number, node_name, scope_name, code_snippet
FROM graph_nodes
WHERE node_type = 'Name'
  AND node_id IN (
      SELECT source_id FROM graph_edges WHERE edge_type = 'AST_CHILD' AND child_type = 'Store'
      EXCEPT
      SELECT source_id FROM graph_edges WHERE edge_type = 'DFG_USE'
  )
