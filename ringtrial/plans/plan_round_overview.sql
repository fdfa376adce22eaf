-- Cells, laboratories and reports per programme and round.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY plan_id, spec_id, times_id, item_id, batch_id, lab_id
            ORDER BY pos DESC) AS rn
        FROM report_store)
    WHERE rn = 1
)
SELECT plan_id, times_id,
       count(DISTINCT (center_id, plan_id, spec_id, times_id, item_id, batch_id)) AS cells,
       count(DISTINCT lab_id) AS labs,
       count(*) AS reports,
       count(*) FILTER (WHERE item_type = 1 AND report_data IS NOT NULL AND isfinite(report_data)
                               AND report_data <> 999) AS valid,
       count(*) FILTER (WHERE report_data IS NULL OR report_data = 999) AS missing,
       count(*) FILTER (WHERE item_type <> 1) AS qualitative
FROM cur GROUP BY plan_id, times_id
