-- Readings as they come back from their pipe-delimited dump.
SELECT slot, enm, du_type, ne, temperature, temperature_level, bs FROM readings
