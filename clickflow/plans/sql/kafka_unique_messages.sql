-- Each message once, at its smallest partition and offset, with its number of copies.
SELECT topic, first(partition ORDER BY partition, "offset") AS partition, first("offset" ORDER BY partition, "offset") AS "offset",
       timestamp, count(*) AS copies
FROM kafka_messages GROUP BY topic, key, value, timestamp
