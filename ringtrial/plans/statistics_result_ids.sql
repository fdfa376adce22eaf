-- Legacy string ID of each statistics-table row.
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
), g AS (
    SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, group_type, group_id, avg(x) AS mean, stddev_samp(x) AS sd FROM tagged GROUP BY center_id, plan_id, spec_id, times_id, item_id, batch_id, group_type, group_id
), trimmed AS (
    SELECT s.*, k.discard_nsd
    FROM tagged s JOIN g USING (center_id, plan_id, spec_id, times_id, item_id, batch_id, group_type, group_id), (VALUES (0), (2), (3)) AS k(discard_nsd)
    WHERE k.discard_nsd = 0 OR g.sd IS NULL OR g.sd = 0
       OR s.x BETWEEN g.mean - k.discard_nsd * g.sd - 1e-9 * g.sd AND g.mean + k.discard_nsd * g.sd + 1e-9 * g.sd
), keys AS (
    SELECT DISTINCT center_id, plan_id, spec_id, times_id, item_id, batch_id, group_type, group_id, discard_nsd FROM trimmed
    UNION ALL
    SELECT DISTINCT center_id, plan_id, spec_id, times_id, item_id, batch_id, 6, 2, 0 FROM v
)
SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, group_type, group_id, discard_nsd,
       center_id::VARCHAR || plan_id::VARCHAR || spec_id::VARCHAR || times_id::VARCHAR || item_id::VARCHAR
       || batch_id::VARCHAR
       || CASE WHEN group_type BETWEEN 1 AND 5 THEN group_id::VARCHAR ELSE '' END
       || CASE group_type WHEN 0 THEN '11' WHEN 1 THEN '22' WHEN 2 THEN '33' WHEN 3 THEN '66'
                          WHEN 4 THEN '44' WHEN 5 THEN '55' ELSE '11' END
       || CASE WHEN group_type = 6 THEN '44' WHEN discard_nsd = 0 THEN '11'
               WHEN discard_nsd = 2 THEN '22' ELSE '33' END AS legacy_id
FROM keys
