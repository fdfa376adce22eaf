-- Quantitative, reported results of the current store.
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
SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, lab_id, method_id, ins_id, ins_brands_id, reagent_brands_id,
       cal_material_brands_id, report_data
FROM v
