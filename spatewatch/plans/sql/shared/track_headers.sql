SELECT file_id, lines, coalesce([trim(name, ' ') FOR name IN lines[1]], []) AS names,
  [
    name FOR name IN ['SID', 'ISO_TIME', 'LAT', 'LON', 'WMO_WIND', 'WMO_PRES', 'BASIN']
    IF NOT list_contains(names, name)
  ] AS missing
FROM split_track_files
