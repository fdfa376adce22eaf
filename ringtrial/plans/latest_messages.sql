-- The twenty most recent readable messages by position.
WITH env AS (
    SELECT *, coalesce(json_type(jt) = 'OBJECT', false) AS readable
    FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS jt FROM report_changes)
), dec AS (
    SELECT *,
           CASE WHEN readable THEN jt ->> 'op_type' END AS op_type,
           CASE WHEN readable THEN jt ->> 'pos' END AS pos,
           CASE WHEN readable THEN jt ->> 'table' END AS source_table,
           CASE WHEN readable AND json_type(jt -> 'after') = 'OBJECT' THEN
               map_from_entries(list_transform(json_keys(jt -> 'after'),
                   lambda k: {'k': lower(k), 'v': json_extract_string(jt -> 'after', '$."' || k || '"')}))
           END AS image
    FROM env
), d AS (
    SELECT pos, value, op_type, kafka_partition, kafka_offset,
           row_number() OVER (PARTITION BY pos, value ORDER BY kafka_partition, kafka_offset) AS rn
    FROM dec WHERE readable AND pos IS NOT NULL
)
SELECT pos, op_type, value FROM d WHERE rn = 1
ORDER BY pos DESC, kafka_partition, kafka_offset LIMIT 20
