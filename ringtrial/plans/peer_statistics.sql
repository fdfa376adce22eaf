-- Untrimmed summary per cell, overall and per peer dimension.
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
    SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, t.group_type, t.group_id, report_data AS x
    FROM v, (VALUES (0), (1), (2), (3), (4), (5)) AS t0(gt),
    LATERAL (SELECT gt AS group_type,
                    CASE gt WHEN 0 THEN 0
                            WHEN 1 THEN coalesce(cal_material_brands_id, -1)
                            WHEN 2 THEN coalesce(ins_brands_id, -1)
                            WHEN 3 THEN coalesce(ins_id, -1)
                            WHEN 4 THEN coalesce(method_id, -1)
                            ELSE coalesce(reagent_brands_id, -1) END AS group_id) AS t
)
SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, group_type, group_id,
       count(*) AS statistics_count,
       avg(x) AS statistics_avg,
       median(x) AS statistics_median,
       coalesce(stddev_samp(x), 0) AS statistics_sd,
       CASE WHEN count(*) = 1 OR avg(x) = 0 THEN 0
            ELSE stddev_samp(x) / avg(x) END AS statistics_cv,
       max(x) AS statistics_max,
       min(x) AS statistics_min
FROM tagged
GROUP BY center_id, plan_id, spec_id, times_id, item_id, batch_id, group_type, group_id
