-- Messages per organiser, programme and speciality.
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
), k AS (
    SELECT CASE WHEN regexp_full_match(trim(map_extract_value(image, 'center_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim(map_extract_value(image, 'center_id')) AS BIGINT) END AS center_id,
           CASE WHEN regexp_full_match(trim(map_extract_value(image, 'plan_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim(map_extract_value(image, 'plan_id')) AS BIGINT) END AS plan_id,
           CASE WHEN regexp_full_match(trim(map_extract_value(image, 'spec_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim(map_extract_value(image, 'spec_id')) AS BIGINT) END AS spec_id
    FROM dec WHERE readable AND image IS NOT NULL
)
SELECT center_id, plan_id, spec_id, count(*) AS messages FROM k GROUP BY ALL
