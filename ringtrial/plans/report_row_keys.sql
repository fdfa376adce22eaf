-- Legacy salted row key and scope string per report key.
SELECT DISTINCT plan_id, spec_id, times_id, item_id, batch_id, lab_id,
       substr(md5(plan_id::VARCHAR || spec_id::VARCHAR || times_id::VARCHAR || item_id::VARCHAR
                  || batch_id::VARCHAR || lab_id::VARCHAR), 1, 4)
         || '_' || plan_id || '_' || spec_id || '_' || times_id || '_' || item_id AS row_key,
       plan_id || '_' || spec_id || '_' || times_id || '_' || item_id AS scope
FROM report_store
