-- Every stored reading with its site code and validation status.
WITH m AS (
    SELECT *, NULLIF(regexp_extract(ne, '[MSCOR]{2}[0-9]{4,5}'), '') AS raw FROM readings
)
SELECT
    slot, enm, du_type, ne,
    CASE WHEN length(raw) = 7 THEN substr(raw, 1, 2) || substr(raw, 4, 4) ELSE raw END AS bs,
    temperature, temperature_level,
    CASE
        WHEN raw IS NULL THEN 'no_site'
        WHEN du_type IS NULL OR du_type NOT IN ('BB', 'DUW', 'TCU', 'DUS') THEN 'bad_type'
        WHEN du_type <> 'BB' AND temperature IS NULL THEN 'no_temperature'
        ELSE 'ok'
    END AS status
FROM m
