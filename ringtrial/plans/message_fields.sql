-- Fields of readable message images: rows and NULL values per name as sent.
WITH env AS (
    SELECT * FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS jt FROM report_changes)
    WHERE coalesce(json_type(jt) = 'OBJECT', false) AND json_type(jt -> 'after') = 'OBJECT'
), kv AS (
    SELECT unnest(json_keys(jt -> 'after')) AS raw_name, jt FROM env
)
SELECT lower(raw_name) AS field, raw_name, count(*) AS rows,
       count(*) FILTER (WHERE json_extract_string(jt -> 'after', '$."' || raw_name || '"') IS NULL) AS null_values
FROM kv GROUP BY ALL
