-- Every endpoint per slot of the captures with its captures, or one row of empty text.
WITH rows AS (
    SELECT CASE query WHEN 'tcu_endpoints' THEN 'TCU' WHEN 'dus_endpoints' THEN 'DUS' ELSE 'DUW' END AS du_type,
           string_split(line, '|') AS f
    FROM mo_exports
    WHERE query IN ('tcu_endpoints', 'dus_endpoints', 'duw_endpoints')
),
endpoints AS (
    SELECT DISTINCT du_type, f[1] AS enm, f[2] AS ne,
           CASE WHEN du_type = 'TCU' THEN f[5] ELSE substr(f[7], 2, length(f[7]) - 2) END AS ip
    FROM rows
    WHERE len(f) = CASE WHEN du_type = 'TCU' THEN 5 ELSE 7 END AND f[3] = 'SYNCHRONIZED'
),
polls AS (
    SELECT s.slot, e.du_type, e.enm, e.ne, translate(e.ip, ' ' || chr(13) || chr(10), '') AS ip
    FROM (SELECT DISTINCT slot FROM captures) s CROSS JOIN endpoints e
),
caps AS (
    SELECT slot, du_type, enm, translate(ip, ' ' || chr(13) || chr(10), '') AS ip, capture_id, text FROM captures
)
SELECT p.slot, p.du_type, p.enm, p.ne, p.ip, c.capture_id, coalesce(c.text, '') AS text
FROM polls p LEFT JOIN caps c
  ON p.slot = c.slot AND p.du_type = c.du_type AND p.enm = c.enm AND p.ip = c.ip
