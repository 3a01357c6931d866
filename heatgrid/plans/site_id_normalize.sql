-- Site code of every distinct node name of the stored readings.
WITH m AS (
    SELECT ne, NULLIF(regexp_extract(ne, '[MSCOR]{2}[0-9]{4,5}'), '') AS raw
    FROM (SELECT DISTINCT ne FROM readings)
)
SELECT ne, CASE WHEN length(raw) = 7 THEN substr(raw, 1, 2) || substr(raw, 4, 4) ELSE raw END AS bs
FROM m
WHERE raw IS NOT NULL
