-- Box-plot figures per cell.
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
), ranked AS (
    SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, report_data AS x,
           row_number() OVER (PARTITION BY center_id, plan_id, spec_id, times_id, item_id, batch_id ORDER BY report_data) AS rk,
           count(*) OVER (PARTITION BY center_id, plan_id, spec_id, times_id, item_id, batch_id) AS n
    FROM v
), pos AS (
    SELECT DISTINCT center_id, plan_id, spec_id, times_id, item_id, batch_id, n, p,
           floor(p * (n + 1))::BIGINT AS j, p * (n + 1) - floor(p * (n + 1)) AS g
    FROM ranked, (VALUES (0.25), (0.5), (0.75)) AS pp(p)
), qv AS (
    SELECT pos.center_id, pos.plan_id, pos.spec_id, pos.times_id, pos.item_id, pos.batch_id, pos.n, pos.p,
           CASE WHEN pos.n < 3 THEN NULL
                WHEN pos.g = 0 THEN max(CASE WHEN r.rk = pos.j THEN r.x END)
                ELSE max(CASE WHEN r.rk = pos.j THEN r.x END)
                     + pos.g * (max(CASE WHEN r.rk = pos.j + 1 THEN r.x END)
                                - max(CASE WHEN r.rk = pos.j THEN r.x END)) END AS q
    FROM pos JOIN ranked r USING (center_id, plan_id, spec_id, times_id, item_id, batch_id)
    GROUP BY pos.center_id, pos.plan_id, pos.spec_id, pos.times_id, pos.item_id, pos.batch_id, pos.n, pos.p, pos.j, pos.g
), quart AS (
    SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, any_value(n) AS n,
           max(CASE WHEN p = 0.25 THEN q END) AS q1,
           max(CASE WHEN p = 0.5 THEN q END) AS q2,
           max(CASE WHEN p = 0.75 THEN q END) AS q3
    FROM qv GROUP BY center_id, plan_id, spec_id, times_id, item_id, batch_id
),
mm AS (SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, round(avg(report_data)::DECIMAL(38,8), 6)::DOUBLE AS mean FROM v GROUP BY center_id, plan_id, spec_id, times_id, item_id, batch_id)
SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, n, q1, q2, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence, mean
FROM quart JOIN mm USING (center_id, plan_id, spec_id, times_id, item_id, batch_id)
