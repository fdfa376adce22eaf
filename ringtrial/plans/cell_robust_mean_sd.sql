-- One-step Algorithm A robust mean and SD per cell.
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
), vx AS (SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, report_data AS x FROM v), med AS (
    SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, median(x) AS m, count(*) AS n FROM vx GROUP BY center_id, plan_id, spec_id, times_id, item_id, batch_id
), mad AS (
    SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, any_value(med.m) AS m, any_value(med.n) AS n,
           1.5 * 1.483 * median(abs(s.x - med.m)) AS r
    FROM vx s JOIN med USING (center_id, plan_id, spec_id, times_id, item_id, batch_id) GROUP BY center_id, plan_id, spec_id, times_id, item_id, batch_id
), rob AS (
    SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, any_value(mad.n) AS n,
           CASE WHEN any_value(mad.r) = 0 THEN any_value(mad.m)
                ELSE avg(least(greatest(s.x, mad.m - mad.r), mad.m + mad.r)) END AS robust_mean,
           CASE WHEN any_value(mad.r) = 0 OR any_value(mad.n) = 1 THEN 0
                ELSE 1.134 * stddev_samp(least(greatest(s.x, mad.m - mad.r), mad.m + mad.r)) END AS robust_sd
    FROM vx s JOIN mad USING (center_id, plan_id, spec_id, times_id, item_id, batch_id) GROUP BY center_id, plan_id, spec_id, times_id, item_id, batch_id
)
SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, n, robust_mean, robust_sd FROM rob
