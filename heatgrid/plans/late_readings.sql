-- Readings of loads that came after their slot's stored (earliest) load.
WITH loads AS (
    SELECT *, to_timestamp((floor(epoch(landed_at) / 900) * 900)::BIGINT) AS load_at FROM readings
),
winners AS (SELECT slot, min(load_at) AS load_at FROM loads GROUP BY slot)
SELECT l.slot, l.enm, l.du_type, l.ne, l.temperature, l.landed_at
FROM loads l JOIN winners w ON l.slot = w.slot AND l.load_at <> w.load_at
