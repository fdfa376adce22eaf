-- Raw and trimmed results of the busiest analyte of the national programme.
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
), pick AS (
    SELECT spec_id, item_id FROM v WHERE plan_id = 500001
    GROUP BY spec_id, item_id ORDER BY count(*) DESC, item_id, spec_id LIMIT 1
), g AS (
    SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, avg(report_data) AS mean, stddev_samp(report_data) AS sd FROM v GROUP BY center_id, plan_id, spec_id, times_id, item_id, batch_id
), rows_ AS (
    SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, lab_id, 0 AS discard_nsd, report_data FROM v
    UNION ALL
    SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, lab_id, k.discard_nsd, report_data
    FROM v JOIN g USING (center_id, plan_id, spec_id, times_id, item_id, batch_id), (VALUES (2), (3)) AS k(discard_nsd)
    WHERE g.sd IS NULL OR g.sd = 0
       OR report_data BETWEEN g.mean - k.discard_nsd * g.sd - 1e-9 * g.sd AND g.mean + k.discard_nsd * g.sd + 1e-9 * g.sd
)
SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, lab_id, discard_nsd, report_data FROM rows_ SEMI JOIN pick USING (spec_id, item_id)
