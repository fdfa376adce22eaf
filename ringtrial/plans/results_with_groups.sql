-- Valid results once per evaluation group of their laboratory.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY plan_id, spec_id, times_id, item_id, batch_id, lab_id
            ORDER BY pos DESC) AS rn
        FROM report_store)
    WHERE rn = 1
), v AS (
    SELECT * FROM cur
    WHERE item_type = 1 AND report_data IS NOT NULL AND isfinite(report_data)
      AND report_data <> 999
), m AS (
    SELECT DISTINCT group_id, lab_id, times_id, item_id FROM group_members
), names AS (
    SELECT group_id, times_id, item_id, min(group_name) AS group_name FROM group_members GROUP BY ALL
), gr AS (
    SELECT v.*, m.group_id, names.group_name
    FROM v JOIN m USING (lab_id, times_id, item_id)
    LEFT JOIN names USING (group_id, times_id, item_id)
)
SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, group_id, lab_id, group_name, report_data FROM gr
