-- One raw row per result element of every valid test-run document.
WITH docs AS (
    SELECT artifact_id, file_name, received_at, j,
        json_extract_string(j, '$.metadata.generated_at') AS generated_at
    FROM (SELECT *, TRY_CAST(body AS JSON) AS j FROM run_artifacts)
    WHERE json_type(j) = 'OBJECT'
      AND json_type(j, '$.metadata.generated_at') = 'VARCHAR'
      AND json_type(j, '$.results') = 'ARRAY'
), elems AS (
    SELECT artifact_id, file_name, received_at, generated_at, CAST(i AS INTEGER) AS result_index,
        json_extract(j, '$.results[' || i || ']') AS el
    FROM (SELECT *, unnest(range(CAST(json_array_length(j, '$.results') AS BIGINT))) AS i FROM docs)
), raw AS (
    SELECT artifact_id, file_name, received_at, generated_at, result_index,
        json_extract_string(el, '$.unique_id') AS unique_id,
        json_extract_string(el, '$.status') AS status,
        CAST(json_extract_string(el, '$.failures') AS INTEGER) AS failures,
        json_exists(el, '$.failures') AS failures_present,
        CAST(json_extract_string(el, '$.execution_time') AS DOUBLE) AS execution_time,
        el
    FROM elems
)
SELECT artifact_id, file_name, generated_at, result_index, unique_id, status, failures,
    failures_present, execution_time
FROM raw
