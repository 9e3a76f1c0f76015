-- Messages stored in more than one row, per source table.
SELECT 'topic_messages' AS source, topic, part_no, msg_offset, CAST(count(*) AS BIGINT) AS copies
FROM topic_messages GROUP BY topic, part_no, msg_offset HAVING count(*) > 1
UNION ALL
SELECT 'place_messages' AS source, topic, part_no, msg_offset, CAST(count(*) AS BIGINT) AS copies
FROM place_messages GROUP BY topic, part_no, msg_offset HAVING count(*) > 1
