-- Mean, SD and three-SD limits per cell.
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
)
SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, count(*) AS n, avg(report_data) AS mean, stddev_samp(report_data) AS sd,
       3 * stddev_samp(report_data) AS three_sd,
       avg(report_data) - 3 * stddev_samp(report_data) AS lower_limit,
       avg(report_data) + 3 * stddev_samp(report_data) AS upper_limit
FROM v GROUP BY center_id, plan_id, spec_id, times_id, item_id, batch_id
