-- Moves of waiting snapshot files to the processed folder.
SELECT object_id, path AS from_path, 'processed/' || regexp_extract(path, '[^/]*$') AS to_path
FROM lake_files WHERE starts_with(path, 'datafiles/') AND ends_with(path, '.json')
