-- Inventory rows of nine-field radio-unit export rows.
WITH rows AS (SELECT string_split(line, '|') AS f FROM mo_exports WHERE query = 'aux_unit_attrs')
SELECT f[1] AS network_element, f[3] || ' ' || f[4] AS equipment, f[9] AS serial_number,
       f[5] AS production_date, f[7] AS product_number, f[6] AS product_name, f[8] AS product_revision
FROM rows
WHERE len(f) = 9 AND regexp_matches(f[1], '^M[OSCR][0-9]{4}') AND contains(f[4], 'RRU')
