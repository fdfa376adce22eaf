-- Extract rows with analyte and speciality names.
SELECT r.ptindex, r.labindex, r.ptmaterialindex, r.itemindex, r.result,
       trim(a.cname) AS item_name, trim(s.cname) AS speciality_name
FROM extract_results r
JOIN extract_analytes a ON a.itemindex = r.itemindex
JOIN extract_specialities s ON s.code = a.speciality
