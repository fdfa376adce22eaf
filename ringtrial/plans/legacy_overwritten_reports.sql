-- Current reports that a store with one row per legacy row key would have lost.
WITH keyed AS (
    SELECT plan_id, spec_id, times_id, item_id, batch_id, lab_id,
           substr(md5(plan_id::VARCHAR || spec_id::VARCHAR || times_id::VARCHAR || item_id::VARCHAR
                      || batch_id::VARCHAR || lab_id::VARCHAR), 1, 4)
             || '_' || plan_id || '_' || spec_id || '_' || times_id || '_' || item_id AS row_key, max(pos) AS pos
    FROM report_store
    GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER w AS place, first_value(batch_id) OVER w AS kept_batch_id, first_value(lab_id) OVER w AS kept_lab_id
    FROM keyed WINDOW w AS (PARTITION BY row_key ORDER BY pos DESC, batch_id DESC, lab_id DESC)
)
SELECT plan_id, spec_id, times_id, item_id, batch_id, lab_id, row_key, pos, kept_batch_id, kept_lab_id
FROM placed WHERE place > 1
