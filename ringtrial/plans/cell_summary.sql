-- Count, mean, median, SD, CV, max and min of valid results per cell.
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
), vx AS (SELECT *, report_data AS x FROM v)
SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id,
       count(*) AS statistics_count,
       avg(x) AS statistics_avg,
       median(x) AS statistics_median,
       coalesce(stddev_samp(x), 0) AS statistics_sd,
       CASE WHEN count(*) = 1 OR avg(x) = 0 THEN 0
            ELSE stddev_samp(x) / avg(x) END AS statistics_cv,
       max(x) AS statistics_max,
       min(x) AS statistics_min
FROM vx
GROUP BY center_id, plan_id, spec_id, times_id, item_id, batch_id
