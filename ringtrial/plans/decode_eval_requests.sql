-- One current tolerance rule per group, round and analyte.
WITH env AS (
    SELECT *, coalesce(json_type(jt) = 'OBJECT', false) AS readable
    FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS jt FROM eval_requests)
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
), req AS (
    SELECT pos,
           CASE WHEN regexp_full_match(trim(map_extract_value(image, 'id')), '[+-]?[0-9]+') THEN TRY_CAST(trim(map_extract_value(image, 'id')) AS BIGINT) END AS group_id,
           CASE WHEN regexp_full_match(trim(map_extract_value(image, 'plan_times_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim(map_extract_value(image, 'plan_times_id')) AS BIGINT) END AS times_id,
           CASE WHEN regexp_full_match(trim(map_extract_value(image, 'project_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim(map_extract_value(image, 'project_id')) AS INTEGER) END AS item_id,
           CASE WHEN regexp_full_match(trim(map_extract_value(image, 'eva_stand_identy')), '[+-]?[0-9]+') THEN TRY_CAST(trim(map_extract_value(image, 'eva_stand_identy')) AS INTEGER) END AS rule_type,
           map_extract_value(image, 'eva_stand_value') AS tol_raw,
           CASE WHEN regexp_full_match(trim(map_extract_value(image, 'eva_stand_value')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(map_extract_value(image, 'eva_stand_value')) AS DECIMAL(20,6)) END AS tolerance
    FROM dec WHERE readable AND op_type IN ('I', 'i') AND image IS NOT NULL
), ok AS (
    SELECT * FROM req
    WHERE group_id IS NOT NULL AND times_id IS NOT NULL AND item_id IS NOT NULL AND rule_type IS NOT NULL
      AND (tol_raw IS NULL OR tolerance IS NOT NULL)
), rules AS (
    SELECT group_id, times_id, item_id, arg_max(rule_type, pos) AS rule_type,
           arg_max(tolerance, pos) AS tolerance, max(pos) AS pos
    FROM ok GROUP BY group_id, times_id, item_id
)
SELECT group_id, times_id, item_id, rule_type, tolerance, pos FROM rules
