-- Landed counter files matching the manifest and their expected name; the lowest file_id per path.
WITH manifest AS (
    SELECT DISTINCT enm, root, name,
           CASE WHEN contains(name, 'ManagedElement') THEN 'BB' ELSE 'DUW' END AS du_type
    FROM dir_listing
    WHERE is_dir AND contains(name, 'SubNetwork') AND NOT contains(name, 'PICO')
      AND (contains(name, 'ManagedElement') OR contains(name, 'RNCE-MOS'))
),
matched AS (
    SELECT f.file_id, f.slot, f.enm, m.du_type, f.path, CAST(length(f.xml) AS INTEGER) AS xml_chars
    FROM pm_files f JOIN manifest m ON f.enm = m.enm
    WHERE f.path = m.root || '/' || m.name || '/A'
        || strftime(timezone('UTC', f.slot) + INTERVAL 3 HOUR, '%Y%m%d.%H%M') || '+0300-'
        || strftime(timezone('UTC', f.slot) + INTERVAL 195 MINUTE, '%H%M') || '+0300_'
        || m.name || '_statsfile.xml.gz'
)
SELECT file_id, slot, enm, du_type, path, xml_chars
FROM matched
QUALIFY row_number() OVER (PARTITION BY path ORDER BY file_id) = 1
