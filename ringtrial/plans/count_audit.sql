-- Total rows, distinct rows and distinct report keys of the report store.
SELECT (SELECT count(*) FROM report_store) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM report_store)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT plan_id, spec_id, times_id, item_id, batch_id, lab_id
                             FROM report_store)) AS distinct_keys
