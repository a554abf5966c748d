-- What became of each delivered test-run document.
WITH bad AS (
    SELECT artifact_id FROM ({{unloadable_artifacts}})
), good AS (
    SELECT artifact_id,
        CAST(left(json_extract_string(body, '$.metadata.generated_at'), 10) AS DATE) AS run_date,
        CAST(json_extract_string(body, '$.metadata.generated_at') AS TIMESTAMPTZ) AS run_at,
        CAST(json_array_length(body, '$.results') AS BIGINT) AS loaded,
        json_extract_string(body, '$.results[*].status') AS statuses
    FROM run_artifacts WHERE artifact_id NOT IN (SELECT artifact_id FROM bad)
)
SELECT a.artifact_id, a.file_name, a.received_at, run_date, run_at, loaded,
    CAST(len(list_filter(statuses, lambda s: s = 'pass')) AS BIGINT) AS passed,
    CAST(len(list_filter(statuses, lambda s: s = 'fail')) AS BIGINT) AS failed,
    CASE WHEN run_at IS NULL THEN 'quarantined'
         WHEN run_at = (SELECT max(g.run_at) FROM good g WHERE g.run_date = good.run_date) THEN 'current'
         ELSE 'superseded' END AS outcome
FROM run_artifacts a LEFT JOIN good USING (artifact_id)
