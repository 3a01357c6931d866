-- Accepted readings: landed no later than seven minutes after the end of their slot.
SELECT slot, enm, du_type, ne, temperature, temperature_level, bs
FROM readings
WHERE landed_at <= slot + INTERVAL 22 MINUTE
