-- Offset range and number of records per topic and partition.
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records
FROM kafka_messages GROUP BY topic, partition
