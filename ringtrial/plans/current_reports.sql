-- Latest write per report key of the report store.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY plan_id, spec_id, times_id, item_id, batch_id, lab_id
            ORDER BY pos DESC) AS rn
        FROM report_store)
    WHERE rn = 1
)
SELECT id, center_id, plan_id, spec_id, times_id, item_id, batch_id, lab_id,
       item_type, item_precision, report_data, method_id, pos
FROM cur
