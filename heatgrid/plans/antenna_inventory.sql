-- Antenna tilt units: identity, integer tilt and limits, calibration and state.
SELECT enm, ne, ldn,
    max(attrs['antennaUnitNumber']) AS antenna_unit_number,
    max(attrs['uniqueId']) AS unique_id,
    max(attrs['serialNumber']) AS serial_number,
    max(CASE WHEN regexp_full_match(trim(attrs['electricalAntennaTilt']), '[+-]?[0-9]+') THEN CAST(trim(attrs['electricalAntennaTilt']) AS INTEGER) END) AS tilt,
    max(CASE WHEN regexp_full_match(trim(attrs['minTilt']), '[+-]?[0-9]+') THEN CAST(trim(attrs['minTilt']) AS INTEGER) END) AS min_tilt,
    max(CASE WHEN regexp_full_match(trim(attrs['maxTilt']), '[+-]?[0-9]+') THEN CAST(trim(attrs['maxTilt']) AS INTEGER) END) AS max_tilt,
    max(attrs['calibrationStatus']) AS calibration_status,
    max(attrs['operationalState']) AS operational_state
FROM mo_snapshot
WHERE mo_class = 'RetSubUnit'
GROUP BY enm, ne, ldn
