-- Power and voltage of every BB and RRU unit from its energy meter, for the minute 202611150000.
WITH units AS (
    SELECT enm, ne, ldn, max(attrs['productName']) AS product_name
    FROM mo_snapshot
    WHERE mo_class = 'FieldReplaceableUnit' AND (contains(ldn, '=RRU-') OR contains(ldn, '=BB-'))
    GROUP BY enm, ne, ldn
),
meters AS (
    SELECT enm, ldn, max(attrs['pmPowerConsumption']) AS power, max(attrs['pmVoltage']) AS voltage
    FROM mo_snapshot WHERE ends_with(ldn, ',EnergyMeter=1') GROUP BY enm, ldn
)
SELECT u.enm, u.ne, '202611150000' AS minute, u.product_name, u.ldn, m.power, m.voltage
FROM units u LEFT JOIN meters m ON u.enm = m.enm AND m.ldn = u.ldn || ',EnergyMeter=1'
