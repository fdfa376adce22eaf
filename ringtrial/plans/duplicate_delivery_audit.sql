-- Total, distinct records, distinct texts and distinct positions of the change table.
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
)
SELECT count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT kafka_offset, kafka_partition, topic, kafka_ts, value FROM report_changes)) AS distinct_rows,
       count(DISTINCT value) AS distinct_values,
       count(DISTINCT pos) FILTER (WHERE readable) AS distinct_positions
FROM dec
