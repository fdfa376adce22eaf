-- Fixed-decimal statistics per sample and analyte, raw and after 2 SD and 3 SD trims.
WITH e AS (
    SELECT r.ptindex, r.ptmaterialindex, r.itemindex, trim(s.cname) AS speciality_name,
           trim(a.cname) AS item_name,
           CASE WHEN regexp_full_match(trim(r.result), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(r.result) AS DOUBLE) END AS x
    FROM extract_results r
    JOIN extract_analytes a ON a.itemindex = r.itemindex
    JOIN extract_specialities s ON s.code = a.speciality
), ok AS (SELECT * FROM e WHERE x IS NOT NULL),
g AS (
    SELECT ptindex, ptmaterialindex, itemindex, speciality_name, item_name, round(avg(x)::DECIMAL(38,8), 2) AS m2,
           round(coalesce(stddev_samp(x), 0)::DECIMAL(38,8), 2) AS s2
    FROM ok GROUP BY ptindex, ptmaterialindex, itemindex, speciality_name, item_name
), t AS (
    SELECT ok.*, k.discard_nsd FROM ok JOIN g USING (ptindex, ptmaterialindex, itemindex, speciality_name, item_name), (VALUES (0), (2), (3)) AS k(discard_nsd)
    WHERE k.discard_nsd = 0 OR g.s2 = 0
       OR x::DECIMAL(38,8) BETWEEN g.m2 - k.discard_nsd * g.s2 AND g.m2 + k.discard_nsd * g.s2
), a AS (
    SELECT ptindex, ptmaterialindex, itemindex, speciality_name, item_name, discard_nsd, count(*) AS n,
           round(avg(x)::DECIMAL(38,8), 2)::DECIMAL(13,2) AS mean,
           round(coalesce(stddev_samp(x), 0)::DECIMAL(38,8), 2)::DECIMAL(13,2) AS sd,
           max(x) AS max_result, min(x) AS min_result
    FROM t GROUP BY ptindex, ptmaterialindex, itemindex, speciality_name, item_name, discard_nsd
)
SELECT ptindex, ptmaterialindex, itemindex, speciality_name, item_name, discard_nsd, n, mean, sd,
       CASE WHEN mean <> 0 THEN (100 * sd / mean)::DECIMAL(13,4) END AS cv, max_result, min_result
FROM a
