-- Value at sorted position ceil(n/2) per cell.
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
), r AS (
    SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, report_data,
           row_number() OVER (PARTITION BY center_id, plan_id, spec_id, times_id, item_id, batch_id ORDER BY report_data) AS rk,
           count(*) OVER (PARTITION BY center_id, plan_id, spec_id, times_id, item_id, batch_id) AS n
    FROM v
)
SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, any_value(n) AS n, max(CASE WHEN rk = ceil(n / 2.0) THEN report_data END) AS lower_median
FROM r
GROUP BY center_id, plan_id, spec_id, times_id, item_id, batch_id
