-- Candidate targets per cell and evaluation group at the analyte's precision.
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
), m AS (
    SELECT DISTINCT group_id, lab_id, times_id, item_id FROM group_members
), names AS (
    SELECT group_id, times_id, item_id, min(group_name) AS group_name FROM group_members GROUP BY ALL
), gr AS (
    SELECT v.*, m.group_id, names.group_name
    FROM v JOIN m USING (lab_id, times_id, item_id)
    LEFT JOIN names USING (group_id, times_id, item_id)
), b AS (
    SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, group_id, avg(report_data) AS mean, median(report_data) AS median,
           max(item_precision) AS p
    FROM gr GROUP BY center_id, plan_id, spec_id, times_id, item_id, batch_id, group_id
), bb AS (
    SELECT *, round(least(mean, median)::DECIMAL(38,8), 2)::DECIMAL(20,2) AS lower_bound,
              round(greatest(mean, median)::DECIMAL(38,8), 2)::DECIMAL(20,2) AS upper_bound
    FROM b
), s AS (
    SELECT *, (10::DECIMAL(20,0)) ^ coalesce(p, 0) AS scale FROM bb
), steps AS (
    SELECT *, floor((upper_bound - lower_bound) * (10 ^ coalesce(p, 0))::DECIMAL(20,0))::BIGINT AS n_steps FROM bb
)
SELECT DISTINCT center_id, plan_id, spec_id, times_id, item_id, batch_id, group_id,
       ((round(lower_bound * (10 ^ coalesce(p, 0))::DECIMAL(20,0) + i, 0))
        / (10 ^ coalesce(p, 0))::DECIMAL(20,0))::DECIMAL(20,6) AS target
FROM steps, range(0, n_steps + 1) AS r(i)
