-- The records that outlive retention and compaction.
SELECT *
FROM topic_log
QUALIFY (record_key IS NULL
         OR topic NOT IN ('cpg.nodes', 'cpg.edges', 'cpg.metadata')
         OR record_offset = max(record_offset) OVER (PARTITION BY topic, partition_no, record_key))
    AND (epoch_us(max(logged_at) OVER ()) - epoch_us(logged_at) > 86400000000 * CASE
             WHEN topic IN ('cpg.nodes', 'cpg.edges', 'cpg.errors') THEN 7
             WHEN topic = 'cpg.metadata' THEN 30
             WHEN topic = 'cpg.neo4j.dlq' THEN 14 END) IS NOT TRUE
