-- Test-run documents that are not loadable JSON objects.
SELECT artifact_id, file_name, received_at, 'not loadable' AS reason
FROM (SELECT *, TRY_CAST(body AS JSON) AS j FROM run_artifacts)
WHERE json_type(j) IS DISTINCT FROM 'OBJECT'
   OR json_type(j, '$.metadata.generated_at') IS DISTINCT FROM 'VARCHAR'
   OR json_type(j, '$.results') IS DISTINCT FROM 'ARRAY'
   OR TRY_CAST(json_extract_string(j, '$.metadata.generated_at') AS TIMESTAMPTZ) IS NULL
