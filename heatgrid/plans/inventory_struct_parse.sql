-- Inventory rows of export rows carrying a product-data struct; 'ND' for a struct holding null.
WITH rows AS (
    SELECT string_split(line, '|') AS f
    FROM mo_exports
    WHERE query IN ('aux_unit_data', 'fru_data', 'slot_data_erbs', 'slot_data_rbs')
),
shaped AS (
    SELECT f[1] AS network_element,
           CASE WHEN len(f) = 4 THEN f[3] ELSE 'DU' END AS equipment,
           CASE WHEN len(f) = 4 THEN f[4] ELSE f[5] END AS struct
    FROM rows
    WHERE regexp_matches(f[1], '^M[OSCR][0-9]{4}') AND len(f) IN (4, 5)
),
pairs AS (
    SELECT *, string_split(replace(replace(struct, '{', ''), '}', ''), ', ') AS p FROM shaped
),
parsed AS (
    SELECT *,
        contains(struct, 'null') AS nd,
        len(list_filter(p, lambda x: NOT contains(x, '='))) > 0 AS bad_pair,
        list_transform(p, lambda x: split_part(x, '=', 1)) AS k
    FROM pairs
)
SELECT network_element, equipment,
    CASE WHEN nd THEN 'ND' ELSE list_transform(list_filter(p, lambda x: split_part(x, '=', 1) = 'serialNumber'), lambda x: split_part(x, '=', 2))[-1] END AS serial_number,
    CASE WHEN nd THEN 'ND' ELSE list_transform(list_filter(p, lambda x: split_part(x, '=', 1) = 'productionDate'), lambda x: split_part(x, '=', 2))[-1] END AS production_date,
    CASE WHEN nd THEN 'ND' ELSE list_transform(list_filter(p, lambda x: split_part(x, '=', 1) = 'productNumber'), lambda x: split_part(x, '=', 2))[-1] END AS product_number,
    CASE WHEN nd THEN 'ND' ELSE list_transform(list_filter(p, lambda x: split_part(x, '=', 1) = 'productName'), lambda x: split_part(x, '=', 2))[-1] END AS product_name,
    CASE WHEN nd THEN 'ND' ELSE list_transform(list_filter(p, lambda x: split_part(x, '=', 1) = 'productRevision'), lambda x: split_part(x, '=', 2))[-1] END AS product_revision
FROM parsed
WHERE nd OR (NOT bad_pair
    AND list_contains(k, 'serialNumber') AND list_contains(k, 'productionDate') AND list_contains(k, 'productNumber')
    AND list_contains(k, 'productName') AND list_contains(k, 'productRevision'))
