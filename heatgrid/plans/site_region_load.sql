-- Distinct site codes and region codes of the site register.
WITH pairs AS (
    SELECT NULLIF(regexp_extract(site_label, '[MSCOR]{2}[0-9]{4}'), '') AS bs,
           CASE region_label WHEN 'Центр' THEN 'CNT' WHEN 'СВ' THEN 'NEA' WHEN 'ЮВ' THEN 'SEA'
                             WHEN 'СЗ' THEN 'NWS' WHEN 'ЮЗ' THEN 'SWS' END AS reg
    FROM site_sheet
)
SELECT DISTINCT bs, reg FROM pairs WHERE bs IS NOT NULL AND reg IS NOT NULL
