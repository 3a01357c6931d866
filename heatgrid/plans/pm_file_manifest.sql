-- Counter-file directories to fetch, tagged with their equipment kind.
SELECT DISTINCT enm, root, name,
       CASE WHEN contains(name, 'ManagedElement') THEN 'BB' ELSE 'DUW' END AS du_type
FROM dir_listing
WHERE is_dir AND contains(name, 'SubNetwork') AND NOT contains(name, 'PICO')
  AND (contains(name, 'ManagedElement') OR contains(name, 'RNCE-MOS'))
