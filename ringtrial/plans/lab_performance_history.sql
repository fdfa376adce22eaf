-- Bias of each laboratory per analyte from round to round, with the number of successive rounds outside 2 SD.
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
), sdi AS (
    SELECT l.plan_id, l.spec_id, l.times_id, l.item_id, l.lab_id, l.lab_mean, p.peer_mean, p.peer_sd, CASE WHEN p.peer_sd IS NULL OR p.peer_sd = 0 THEN NULL ELSE (l.lab_mean - p.peer_mean) / p.peer_sd END AS sdi
    FROM l JOIN p ON l.plan_id IS NOT DISTINCT FROM p.plan_id AND l.spec_id IS NOT DISTINCT FROM p.spec_id AND l.times_id IS NOT DISTINCT FROM p.times_id AND l.item_id IS NOT DISTINCT FROM p.item_id
), judged AS (
    SELECT *, count(sdi) OVER w AS k, CASE WHEN abs(sdi) > 2.000000001 THEN 1 WHEN sdi IS NOT NULL THEN 0 END AS outside
    FROM sdi WINDOW w AS (PARTITION BY plan_id, spec_id, item_id, lab_id ORDER BY times_id)
)
SELECT plan_id, spec_id, item_id, lab_id, times_id, sdi,
       (SELECT p.sdi FROM judged p WHERE p.plan_id = j.plan_id AND p.spec_id = j.spec_id AND p.item_id = j.item_id
            AND p.lab_id = j.lab_id AND p.sdi IS NOT NULL AND p.times_id < j.times_id ORDER BY p.times_id DESC LIMIT 1) AS previous_sdi,
       CASE WHEN sdi IS NOT NULL THEN k - coalesce((SELECT max(p.k) FROM judged p WHERE p.plan_id = j.plan_id AND p.spec_id = j.spec_id
            AND p.item_id = j.item_id AND p.lab_id = j.lab_id AND p.outside = 0 AND p.times_id <= j.times_id), 0) END AS rounds_outside
FROM judged j
