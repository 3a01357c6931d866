-- The six orderings re-sorted by region (NULL first), then position; the place is global.
-- A site code with several regions takes the last one in code order, as the region history numbers them.
WITH site_max AS (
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
),
register AS (
    SELECT DISTINCT regexp_extract(site_label, '[MSCOR]{2}[0-9]{4}') AS bs,
           CASE region_label WHEN 'Центр' THEN 'CNT' WHEN 'СВ' THEN 'NEA' WHEN 'ЮВ' THEN 'SEA'
                             WHEN 'СЗ' THEN 'NWS' WHEN 'ЮЗ' THEN 'SWS' END AS reg
    FROM site_sheet
),
regions AS (SELECT bs, max(reg) AS reg FROM register WHERE bs <> '' AND reg IS NOT NULL GROUP BY bs),
long AS (
    SELECT slot, 'overall' AS ordering, enm, bs, TRUE AS present, CAST(max_temperature AS DOUBLE) AS metric FROM site_max
    UNION ALL
    SELECT slot, 'level' AS ordering, enm, bs, has_bb AS present, CAST(max_level AS DOUBLE) AS metric FROM site_max
    UNION ALL
    SELECT slot, 'bb' AS ordering, enm, bs, has_bb AS present, CAST(max_bb AS DOUBLE) AS metric FROM site_max
    UNION ALL
    SELECT slot, 'duw' AS ordering, enm, bs, has_duw AS present, CAST(max_duw AS DOUBLE) AS metric FROM site_max
    UNION ALL
    SELECT slot, 'tcu' AS ordering, enm, bs, has_tcu AS present, CAST(max_tcu AS DOUBLE) AS metric FROM site_max
    UNION ALL
    SELECT slot, 'dus' AS ordering, enm, bs, has_dus AS present, CAST(max_dus AS DOUBLE) AS metric FROM site_max
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY slot, ordering ORDER BY present DESC, metric DESC NULLS LAST, bs, enm) AS position
    FROM long
)
SELECT r.slot, r.ordering, r.enm, r.bs, g.reg,
       row_number() OVER (PARTITION BY r.slot, r.ordering ORDER BY g.reg ASC NULLS FIRST, r.position) AS region_position
FROM ranked r LEFT JOIN regions g ON r.bs = g.bs
