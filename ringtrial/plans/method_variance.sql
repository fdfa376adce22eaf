-- Count, sample variance and median of valid results per analyte and method.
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
)
SELECT item_id, method_id, count(*) AS n, var_samp(report_data) AS variance, median(report_data) AS median
FROM v GROUP BY item_id, method_id
