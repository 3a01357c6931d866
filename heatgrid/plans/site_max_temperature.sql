-- Per slot and site: hottest reading overall and per kind, BB level, kinds present.
WITH m AS (
    SELECT *, NULLIF(regexp_extract(ne, '[MSCOR]{2}[0-9]{4,5}'), '') AS raw FROM readings
),
valid AS (
    SELECT slot, enm, du_type, temperature, temperature_level,
           CASE WHEN length(raw) = 7 THEN substr(raw, 1, 2) || substr(raw, 4, 4) ELSE raw END AS bs
    FROM m
    WHERE raw IS NOT NULL AND du_type IN ('BB', 'DUW', 'TCU', 'DUS')
      AND (du_type = 'BB' OR temperature IS NOT NULL)
)
SELECT
    slot, enm, bs,
    max(temperature) AS max_temperature,
    max(CASE WHEN du_type = 'BB' THEN temperature_level END) AS max_level,
    max(CASE WHEN du_type = 'BB' THEN temperature END) AS max_bb,
    max(CASE WHEN du_type = 'DUW' THEN temperature END) AS max_duw,
    max(CASE WHEN du_type = 'TCU' THEN temperature END) AS max_tcu,
    max(CASE WHEN du_type = 'DUS' THEN temperature END) AS max_dus,
    bool_or(du_type = 'BB') AS has_bb,
    bool_or(du_type = 'DUW') AS has_duw,
    bool_or(du_type = 'TCU') AS has_tcu,
    bool_or(du_type = 'DUS') AS has_dus
FROM valid
GROUP BY slot, enm, bs
