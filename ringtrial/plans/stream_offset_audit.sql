-- Offset range and record count per topic and partition of the change table.
SELECT topic, kafka_partition, min(kafka_offset) AS from_offset, max(kafka_offset) + 1 AS until_offset,
       count(*) AS records
FROM report_changes GROUP BY topic, kafka_partition
