-- Where every publication stands once the whole log has been streamed, with a timeout of a minute.
WITH fields AS (
    SELECT topic, logged_at, (logged_at, record_offset, partition_no) AS arrival, event,
           event ->> 'file_id' AS file_id, event ->> 'file_hash' AS file_hash,
           event ->> 'event_time' AS event_time,
           if(topic = 'cpg.nodes', event ->> 'node_id', event ->> 'edge_id') AS element_id,
           [if(json_type(total) LIKE '%INT', try_cast(total AS BIGINT), NULL)::HUGEINT
            FOR total IN json_extract(event, ['$.total_nodes', '$.total_edges.ast',
                '$.total_edges.cfg', '$.total_edges.dfg', '$.total_edges.call'])] AS totals
    FROM (SELECT *, try_cast(record_value AS JSON) AS event FROM topic_log)
), used AS (
    SELECT * FROM fields
    WHERE file_id IS NOT NULL AND file_hash IS NOT NULL
      AND event_time SIMILAR TO
          '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'
      AND try_cast(event_time[:10] AS DATE) IS NOT NULL
      AND CASE topic
          WHEN 'cpg.metadata' THEN (event ->> 'parse_status') = 'success'
          WHEN 'cpg.nodes' THEN true
          WHEN 'cpg.edges' THEN (event ->> 'source_id') || (event ->> 'target_id') IS NOT NULL END
      AND (topic = 'cpg.metadata'
           OR element_id IS NOT NULL AND json_type(event, 'properties') = 'OBJECT')
), announcements AS (
    SELECT file_id, file_hash, logged_at AS announced_at, totals[1]::BIGINT AS expected_nodes,
           try_cast(totals[2] + totals[3] + totals[4] + totals[5] AS BIGINT) AS expected_edges
    FROM used
    WHERE topic = 'cpg.metadata' AND expected_nodes IS NOT NULL AND expected_edges IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, file_hash ORDER BY arrival) = 1
), arrivals AS (
    SELECT file_id, file_hash, min(first_at) AS opened_at,
           list(first_at ORDER BY first_at) FILTER (topic = 'cpg.nodes') AS node_times,
           list(first_at ORDER BY first_at) FILTER (topic = 'cpg.edges') AS edge_times
    FROM (
        SELECT file_id, file_hash, topic, element_id, min(logged_at) AS first_at
        FROM used GROUP BY ALL
    )
    GROUP BY ALL
), publications AS (
    SELECT *, opened_at + INTERVAL 60 SECONDS AS deadline,
           if(expected_nodes > 0, node_times[expected_nodes], announced_at) AS nodes_at,
           if(expected_edges > 0, edge_times[expected_edges], announced_at) AS edges_at,
           if(nodes_at IS NULL OR edges_at IS NULL, NULL,
              greatest(announced_at, nodes_at, edges_at)) AS completed_at
    FROM arrivals LEFT JOIN announcements USING (file_id, file_hash)
)
SELECT file_id, file_hash, opened_at, expected_nodes, expected_edges, completed_at,
       CASE WHEN completed_at <= deadline THEN 'complete'
            WHEN completed_at > deadline THEN 'late'
            WHEN (SELECT max(logged_at) FROM used) > deadline THEN 'overdue'
            ELSE 'waiting' END AS status
FROM publications
