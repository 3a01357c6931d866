-- Truncated mean of the digit-only tokens after 'Temp:' on each line of DUS and DUW captures.
WITH lines AS (
    SELECT capture_id, slot, du_type, enm, ip,
           unnest(list_filter(regexp_split_to_array(text, '[\r\n]'), lambda x: contains(x, 'Temp:'))) AS line
    FROM captures WHERE du_type IN ('DUS', 'DUW')
),
tokens AS (
    SELECT capture_id, slot, du_type, enm, ip,
           unnest(string_split(regexp_replace(substr(line, strpos(line, 'Temp:') + 5), '^\s+|\s+$', '', 'g'), ' ')) AS t
    FROM lines
)
SELECT capture_id, slot, du_type, enm, ip,
       CAST(trunc(sum(CAST(t AS HUGEINT)) / count(*)) AS DOUBLE) AS temperature
FROM tokens
WHERE regexp_full_match(t, '[0-9]+')
GROUP BY capture_id, slot, du_type, enm, ip
