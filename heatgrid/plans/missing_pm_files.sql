-- Per slot of the landed files, manifest directories without their expected file.
WITH manifest AS (
    SELECT DISTINCT enm, root, name,
           CASE WHEN contains(name, 'ManagedElement') THEN 'BB' ELSE 'DUW' END AS du_type
    FROM dir_listing
    WHERE is_dir AND contains(name, 'SubNetwork') AND NOT contains(name, 'PICO')
      AND (contains(name, 'ManagedElement') OR contains(name, 'RNCE-MOS'))
),
expected AS (
    SELECT s.slot, m.enm, m.name, m.du_type,
           m.root || '/' || m.name || '/A'
        || strftime(timezone('UTC', s.slot) + INTERVAL 3 HOUR, '%Y%m%d.%H%M') || '+0300-'
        || strftime(timezone('UTC', s.slot) + INTERVAL 195 MINUTE, '%H%M') || '+0300_'
        || m.name || '_statsfile.xml.gz' AS path
    FROM (SELECT DISTINCT slot FROM pm_files) s CROSS JOIN manifest m
)
SELECT e.slot, e.enm, e.name, e.du_type
FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM pm_files f WHERE f.enm = e.enm AND f.path = e.path)
