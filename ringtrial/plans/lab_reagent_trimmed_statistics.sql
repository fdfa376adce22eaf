-- Summary per cell by laboratory and by reagent name, untrimmed and trimmed.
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
), tagged AS (
    SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, 'lab' AS breakdown, lab_id::BIGINT AS group_id, report_data AS x FROM v
    UNION ALL
    SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, 'reagent', coalesce(reagent_name_id, -1)::BIGINT, report_data FROM v
), g AS (
    SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, breakdown, group_id, avg(x) AS mean, stddev_samp(x) AS sd FROM tagged GROUP BY center_id, plan_id, spec_id, times_id, item_id, batch_id, breakdown, group_id
), trimmed AS (
    SELECT s.*, k.discard_nsd
    FROM tagged s JOIN g USING (center_id, plan_id, spec_id, times_id, item_id, batch_id, breakdown, group_id), (VALUES (0), (2), (3)) AS k(discard_nsd)
    WHERE k.discard_nsd = 0 OR g.sd IS NULL OR g.sd = 0
       OR s.x BETWEEN g.mean - k.discard_nsd * g.sd - 1e-9 * g.sd AND g.mean + k.discard_nsd * g.sd + 1e-9 * g.sd
)
SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, breakdown, group_id, discard_nsd,
       count(*) AS statistics_count,
       avg(x) AS statistics_avg,
       median(x) AS statistics_median,
       coalesce(stddev_samp(x), 0) AS statistics_sd,
       CASE WHEN count(*) = 1 OR avg(x) = 0 THEN 0
            ELSE stddev_samp(x) / avg(x) END AS statistics_cv,
       max(x) AS statistics_max,
       min(x) AS statistics_min
FROM trimmed
GROUP BY center_id, plan_id, spec_id, times_id, item_id, batch_id, breakdown, group_id, discard_nsd
