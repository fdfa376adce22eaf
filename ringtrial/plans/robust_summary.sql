-- Robust consensus row of each cell.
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
), vx AS (SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, report_data AS x FROM v),
med AS (
    SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, median(x) AS m, count(*) AS n FROM vx GROUP BY center_id, plan_id, spec_id, times_id, item_id, batch_id
), mad AS (
    SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, any_value(med.m) AS m, any_value(med.n) AS n,
           1.5 * 1.483 * median(abs(s.x - med.m)) AS r
    FROM vx s JOIN med USING (center_id, plan_id, spec_id, times_id, item_id, batch_id) GROUP BY center_id, plan_id, spec_id, times_id, item_id, batch_id
), rob AS (
    SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, any_value(mad.n) AS n,
           CASE WHEN any_value(mad.r) = 0 THEN any_value(mad.m)
                ELSE avg(least(greatest(s.x, mad.m - mad.r), mad.m + mad.r)) END AS robust_mean,
           CASE WHEN any_value(mad.r) = 0 OR any_value(mad.n) = 1 THEN 0
                ELSE 1.134 * stddev_samp(least(greatest(s.x, mad.m - mad.r), mad.m + mad.r)) END AS robust_sd
    FROM vx s JOIN mad USING (center_id, plan_id, spec_id, times_id, item_id, batch_id) GROUP BY center_id, plan_id, spec_id, times_id, item_id, batch_id
), ranked AS (
    SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, x AS x,
           row_number() OVER (PARTITION BY center_id, plan_id, spec_id, times_id, item_id, batch_id ORDER BY x) AS rk,
           count(*) OVER (PARTITION BY center_id, plan_id, spec_id, times_id, item_id, batch_id) AS n
    FROM vx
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
mm AS (SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, max(x) AS mx, min(x) AS mn FROM vx GROUP BY center_id, plan_id, spec_id, times_id, item_id, batch_id)
SELECT center_id, plan_id, spec_id, times_id, item_id, batch_id, 6 AS group_type, 2 AS group_id, 0 AS discard_nsd,
       rob.n AS statistics_count, robust_mean AS statistics_avg, q2 AS statistics_median,
       robust_sd AS statistics_sd, 0.7413 * (q3 - q1) AS statistics_cv,
       mx AS statistics_max, mn AS statistics_min
FROM rob JOIN quart USING (center_id, plan_id, spec_id, times_id, item_id, batch_id) JOIN mm USING (center_id, plan_id, spec_id, times_id, item_id, batch_id)
