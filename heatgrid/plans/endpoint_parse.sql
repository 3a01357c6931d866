-- Reachable endpoints per equipment kind from the discovery exports.
WITH rows AS (
    SELECT CASE query WHEN 'tcu_endpoints' THEN 'TCU' WHEN 'dus_endpoints' THEN 'DUS' ELSE 'DUW' END AS du_type,
           string_split(line, '|') AS f
    FROM mo_exports
    WHERE query IN ('tcu_endpoints', 'dus_endpoints', 'duw_endpoints')
)
SELECT DISTINCT du_type, f[1] AS enm, f[2] AS ne,
       CASE WHEN du_type = 'TCU' THEN f[5] ELSE substr(f[7], 2, length(f[7]) - 2) END AS ip
FROM rows
WHERE len(f) = CASE WHEN du_type = 'TCU' THEN 5 ELSE 7 END AND f[3] = 'SYNCHRONIZED'
