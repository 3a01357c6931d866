-- First-sensor temperature of each TCU capture: the last examined line with a value wins.
WITH lines AS (
    SELECT capture_id, slot, enm, ip,
           list_filter(regexp_split_to_array(text, '[\r\n]'),
                       lambda x: contains(x, 'Temp sensor 1') AND regexp_matches(x, '[-0-9]+ C')) AS l
    FROM captures WHERE du_type = 'TCU'
),
picked AS (
    SELECT capture_id, slot, enm, ip, regexp_extract(l[-1], '([-0-9]+) C', 1) AS v FROM lines WHERE len(l) > 0
)
SELECT capture_id, slot, enm, ip, CAST(v AS DOUBLE) AS temperature
FROM picked WHERE regexp_full_match(v, '-?[0-9]+')
