-- Each valid result with its cell's n, mean, SD and median.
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
), g AS (
    SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, count(*) AS cell_n, avg(report_data) AS cell_mean,
           stddev_samp(report_data) AS cell_sd, median(report_data) AS cell_median
    FROM v GROUP BY center_id, plan_id, spec_id, times_id, item_id, batch_id
)
SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, lab_id, report_data, cell_n, cell_mean, cell_sd, cell_median
FROM v JOIN g USING (center_id, plan_id, spec_id, times_id, item_id, batch_id)
