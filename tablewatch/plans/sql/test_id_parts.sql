-- Each distinct test id split into test name, type, model and column.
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
), parsed AS (
    SELECT unique_id, test_name, test_type,
        CASE WHEN test_type = 'custom' THEN test_name
             WHEN strpos(rest, '_') > 0 THEN substr(rest, 1, strpos(rest, '_') - 1)
             ELSE rest END AS model_name,
        CASE WHEN test_type = 'custom' THEN NULL
             WHEN strpos(rest, '_') > 0 THEN substr(rest, strpos(rest, '_') + 1)
             ELSE NULL END AS column_name,
        rest
    FROM (
        SELECT unique_id, test_name, test_type,
            CASE WHEN test_type = 'custom' THEN NULL
                 ELSE substr(test_name, length(test_type) + 2) END AS rest
        FROM (
            SELECT unique_id, test_name,
                CASE WHEN starts_with(test_name, 'not_null') THEN 'not_null'
                     WHEN starts_with(test_name, 'unique') THEN 'unique'
                     WHEN starts_with(test_name, 'accepted_values') THEN 'accepted_values'
                     WHEN starts_with(test_name, 'relationships') THEN 'relationships'
                     ELSE 'custom' END AS test_type
            FROM (
                SELECT DISTINCT unique_id,
                    CASE WHEN len(string_split(unique_id, '.')) >= 3
                         THEN string_split(unique_id, '.')[3] ELSE unique_id END AS test_name
                FROM raw WHERE unique_id IS NOT NULL
            )
        )
    )
)
SELECT unique_id, test_name, test_type, model_name, column_name FROM parsed
