-- SD ratio of each laboratory against all laboratories of its scope.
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
), l AS (
    SELECT plan_id, spec_id, times_id, item_id, lab_id, avg(report_data) AS lab_mean, stddev_samp(report_data) AS lab_sd
    FROM v GROUP BY plan_id, spec_id, times_id, item_id, lab_id
), p AS (
    SELECT plan_id, spec_id, times_id, item_id, avg(report_data) AS peer_mean, stddev_samp(report_data) AS peer_sd
    FROM v GROUP BY plan_id, spec_id, times_id, item_id
)
SELECT l.plan_id, l.spec_id, l.times_id, l.item_id, l.lab_id, l.lab_sd, p.peer_sd, CASE WHEN l.lab_sd IS NULL OR p.peer_sd IS NULL OR p.peer_sd = 0 THEN 0 ELSE l.lab_sd / p.peer_sd END AS cvi
FROM l JOIN p ON l.plan_id IS NOT DISTINCT FROM p.plan_id AND l.spec_id IS NOT DISTINCT FROM p.spec_id AND l.times_id IS NOT DISTINCT FROM p.times_id AND l.item_id IS NOT DISTINCT FROM p.item_id
