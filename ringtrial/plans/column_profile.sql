-- Max, min, sample variance and mean of four numeric report columns.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY plan_id, spec_id, times_id, item_id, batch_id, lab_id
            ORDER BY pos DESC) AS rn
        FROM report_store)
    WHERE rn = 1
), vals AS (
    SELECT 'report_data' AS column_name,
           CASE WHEN report_data IS NOT NULL AND isfinite(report_data) AND report_data <> 999
                THEN report_data END AS value FROM cur
    UNION ALL SELECT 'item_precision', item_precision::DOUBLE FROM cur
    UNION ALL SELECT 'lab_longitude',
           CASE WHEN regexp_full_match(trim(lab_longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(lab_longitude) AS DOUBLE) END FROM cur
    UNION ALL SELECT 'lab_latitude',
           CASE WHEN regexp_full_match(trim(lab_latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(lab_latitude) AS DOUBLE) END FROM cur
)
SELECT column_name, max(value) AS max_value, min(value) AS min_value,
       var_samp(value) AS variance, avg(value) AS mean
FROM vals GROUP BY column_name
