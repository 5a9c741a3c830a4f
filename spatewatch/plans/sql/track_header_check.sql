SELECT file_id, len(missing) = 0 AS accepted,
  coalesce(array_to_string(missing, ','), '') AS missing_columns,
  len(names)::INT AS n_columns, greatest(len(lines) - 1, 0) AS n_records
FROM track_headers
