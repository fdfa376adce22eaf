-- Statistics of the accepted messages alone, by lot, instrument, method and reagent.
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
), imgs AS (
    SELECT DISTINCT ON (list_sort(map_entries(image))) image FROM cls WHERE reason IS NULL
), r AS (
    SELECT CASE WHEN regexp_full_match(trim(map_extract_value(image, 'spec_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim(map_extract_value(image, 'spec_id')) AS INTEGER) END AS spec_id,
           CASE WHEN regexp_full_match(trim(map_extract_value(image, 'item_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim(map_extract_value(image, 'item_id')) AS INTEGER) END AS item_id,
           CASE WHEN regexp_full_match(trim(map_extract_value(image, 'item_type')), '[+-]?[0-9]+') THEN TRY_CAST(trim(map_extract_value(image, 'item_type')) AS INTEGER) END AS item_type,
           CASE WHEN regexp_full_match(trim(map_extract_value(image, 'report_data')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(map_extract_value(image, 'report_data')) AS DOUBLE)) THEN TRY_CAST(trim(map_extract_value(image, 'report_data')) AS DOUBLE) END AS report_data,
           CASE WHEN regexp_full_match(trim(map_extract_value(image, 'batch_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim(map_extract_value(image, 'batch_id')) AS BIGINT) END AS batch_id,
           CASE WHEN regexp_full_match(trim(map_extract_value(image, 'lab_ins_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim(map_extract_value(image, 'lab_ins_id')) AS BIGINT) END AS lab_ins_id,
           CASE WHEN regexp_full_match(trim(map_extract_value(image, 'method_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim(map_extract_value(image, 'method_id')) AS INTEGER) END AS method_id,
           CASE WHEN regexp_full_match(trim(map_extract_value(image, 'reagent_name_id')), '[+-]?[0-9]+') THEN TRY_CAST(trim(map_extract_value(image, 'reagent_name_id')) AS INTEGER) END AS reagent_name_id FROM (SELECT image FROM imgs)
), ok AS (SELECT * FROM r WHERE item_type = 1 AND report_data IS NOT NULL AND report_data <> 999),
long AS (
    SELECT spec_id, item_id, 'lot' AS breakdown, batch_id::BIGINT AS value, report_data FROM ok
    UNION ALL SELECT spec_id, item_id, 'instrument', lab_ins_id::BIGINT, report_data FROM ok
    UNION ALL SELECT spec_id, item_id, 'method', method_id::BIGINT, report_data FROM ok
    UNION ALL SELECT spec_id, item_id, 'reagent', reagent_name_id::BIGINT, report_data FROM ok
)
SELECT spec_id, item_id, breakdown, value, count(*) AS n, avg(report_data) AS mean,
       stddev_samp(report_data) AS sd, max(report_data) AS max_x, min(report_data) AS min_x
FROM long GROUP BY ALL
