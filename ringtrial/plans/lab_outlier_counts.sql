-- Results per laboratory and round, and those outside 2 SD and 3 SD of their cells.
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
    SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, avg(report_data) AS mean, stddev_samp(report_data) AS sd FROM v GROUP BY center_id, plan_id, spec_id, times_id, item_id, batch_id
), f AS (
    SELECT v.lab_id, v.plan_id, v.times_id,
           (g.sd IS NULL OR g.sd = 0 OR report_data BETWEEN g.mean - 2 * g.sd - 1e-9 * g.sd AND g.mean + 2 * g.sd + 1e-9 * g.sd) AS in2,
           (g.sd IS NULL OR g.sd = 0 OR report_data BETWEEN g.mean - 3 * g.sd - 1e-9 * g.sd AND g.mean + 3 * g.sd + 1e-9 * g.sd) AS in3
    FROM v JOIN g USING (center_id, plan_id, spec_id, times_id, item_id, batch_id)
)
SELECT lab_id, plan_id, times_id, count(*) AS results,
       count(*) FILTER (WHERE NOT in2) AS cut_2sd, count(*) FILTER (WHERE NOT in3) AS cut_3sd
FROM f GROUP BY lab_id, plan_id, times_id
