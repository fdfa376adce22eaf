-- Store rows plus decoded reports whose report key the store lacks.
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
), cls AS (
    SELECT *, CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN op_type IS NULL OR op_type NOT IN ('I', 'i') THEN 'not_insert'
        WHEN image IS NULL THEN 'no_image'
        WHEN (CASE WHEN regexp_full_match(trim(map_extract_value(image, 'center_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim(map_extract_value(image, 'center_id')) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(trim(map_extract_value(image, 'plan_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim(map_extract_value(image, 'plan_id')) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(trim(map_extract_value(image, 'spec_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim(map_extract_value(image, 'spec_id')) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(trim(map_extract_value(image, 'times_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim(map_extract_value(image, 'times_id')) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(trim(map_extract_value(image, 'item_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim(map_extract_value(image, 'item_id')) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(trim(map_extract_value(image, 'batch_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim(map_extract_value(image, 'batch_id')) AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(trim(map_extract_value(image, 'lab_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim(map_extract_value(image, 'lab_id')) AS BIGINT) END) IS NULL THEN 'bad_key'
        WHEN map_extract_value(image, 'report_data') IS NOT NULL AND (CASE WHEN regexp_full_match(trim(map_extract_value(image, 'report_data')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(map_extract_value(image, 'report_data')) AS DOUBLE)) THEN TRY_CAST(trim(map_extract_value(image, 'report_data')) AS DOUBLE) END) IS NULL THEN 'bad_measurement'
    END AS reason
    FROM dec
), acc AS (
    SELECT pos, CASE WHEN regexp_full_match(trim(map_extract_value(image, 'plan_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim(map_extract_value(image, 'plan_id')) AS BIGINT) END AS plan_id,
           CASE WHEN regexp_full_match(trim(map_extract_value(image, 'spec_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim(map_extract_value(image, 'spec_id')) AS INTEGER) END AS spec_id,
           CASE WHEN regexp_full_match(trim(map_extract_value(image, 'times_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim(map_extract_value(image, 'times_id')) AS BIGINT) END AS times_id,
           CASE WHEN regexp_full_match(trim(map_extract_value(image, 'item_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim(map_extract_value(image, 'item_id')) AS INTEGER) END AS item_id,
           CASE WHEN regexp_full_match(trim(map_extract_value(image, 'batch_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim(map_extract_value(image, 'batch_id')) AS BIGINT) END AS batch_id,
           CASE WHEN regexp_full_match(trim(map_extract_value(image, 'lab_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim(map_extract_value(image, 'lab_id')) AS BIGINT) END AS lab_id,
           CASE WHEN regexp_full_match(trim(map_extract_value(image, 'report_data')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(map_extract_value(image, 'report_data')) AS DOUBLE)) THEN TRY_CAST(trim(map_extract_value(image, 'report_data')) AS DOUBLE) END AS report_data
    FROM cls WHERE reason IS NULL
), cand AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY plan_id, spec_id, times_id, item_id, batch_id, lab_id ORDER BY pos DESC, report_data DESC NULLS LAST) AS rn FROM acc)
    WHERE rn = 1
)
SELECT plan_id, spec_id, times_id, item_id, batch_id, lab_id, report_data, pos, false AS from_changes FROM report_store
UNION ALL
SELECT plan_id, spec_id, times_id, item_id, batch_id, lab_id, report_data, pos, true FROM cand ANTI JOIN (SELECT DISTINCT plan_id, spec_id, times_id, item_id, batch_id, lab_id FROM report_store) s USING (plan_id, spec_id, times_id, item_id, batch_id, lab_id)
