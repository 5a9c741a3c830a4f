-- Each rainfall file as a list of lines, each a list of fields.
SELECT * EXCLUDE (file_text), [
    [
      CASE WHEN regexp_full_match(field, '".*"') THEN replace(field[2:-2], '""', '"') ELSE field END
      FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ]
    FOR line IN regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n')
    IF line <> ''
  ] AS lines
FROM rain_files
