-- For each distinct landing time taken as a run time: the latest complete slot and its local label.
WITH runs AS (SELECT DISTINCT landed_at AS run_ts FROM readings),
slots AS (
    SELECT run_ts,
           to_timestamp((floor((epoch(run_ts) - 420) / 900) * 900 - 900)::BIGINT) AS slot
    FROM runs
)
SELECT run_ts, slot, strftime(timezone('UTC', slot) + INTERVAL 3 HOUR, '%Y%m%d.%H%M') AS label FROM slots
