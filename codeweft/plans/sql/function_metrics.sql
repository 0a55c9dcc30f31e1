-- Length, fan-in, fan-out, external calls and complexity of each function.
SELECT DISTINCT node_id, file_id, node_name, end_lineno - line_number + 1 AS line_count,
       (SELECT count(DISTINCT source_id) FROM graph_edges
        WHERE edge_type = 'CALL' AND target_id = f.node_id) AS fan_in,
       (SELECT count(DISTINCT target_id) FROM graph_edges
        WHERE edge_type = 'CALL' AND source_id = f.node_id) AS fan_out,
       (SELECT count(DISTINCT edge_id) FROM graph_edges
        WHERE edge_type = 'CALL_EXTERNAL' AND source_id = f.node_id) AS external_calls,
       (SELECT 1 + count(DISTINCT edge_id)
        FROM graph_edges JOIN graph_nodes n ON n.node_id = source_id
        WHERE edge_type IN ('CFG_BRANCH_TRUE', 'CFG_EXCEPT')
          AND n.file_id = f.file_id
          AND n.line_number BETWEEN f.line_number AND f.end_lineno) AS complexity
FROM graph_nodes f
WHERE node_type IN ('FunctionDef', 'AsyncFunctionDef')
