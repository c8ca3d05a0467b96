WITH v AS (
WITH docs AS (
    SELECT * FROM position_reports
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY stored_at) = 1
),
kept AS (
    SELECT * FROM docs
    WHERE plate IS NOT NULL AND unix_time IS NOT NULL AND lane IS NOT NULL AND dist IS NOT NULL
),
ref AS (SELECT max(unix_time) AS as_of FROM kept),
last AS (SELECT k.*, row_number() OVER (PARTITION BY highway, plate ORDER BY unix_time DESC, dist DESC, lane DESC, in_lane DESC NULLS LAST) AS rk
         FROM kept k)
SELECT highway, plate, unix_time AS last_time, lane, dist, ref.as_of - unix_time AS age,
       CASE WHEN in_lane = false THEN 'exited' WHEN ref.as_of - unix_time <= 4 THEN 'moving'
            WHEN ref.as_of - unix_time <= 44 THEN 'stalled' ELSE 'cleared' END AS state
FROM last, ref WHERE rk = 1
)
SELECT highway,
       CAST(count(*) FILTER (WHERE state IN ('moving', 'stalled')) AS BIGINT) AS vehicles,
       CAST(count(*) FILTER (WHERE state = 'moving') AS BIGINT) AS moving,
       CAST(count(*) FILTER (WHERE state = 'stalled') AS BIGINT) AS collisions,
       CAST(count(*) FILTER (WHERE state = 'exited') AS BIGINT) AS exited
FROM v GROUP BY highway
