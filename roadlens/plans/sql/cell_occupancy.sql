WITH docs AS (
    SELECT * FROM position_reports
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY stored_at) = 1
),
kept AS (
    SELECT * FROM docs
    WHERE plate IS NOT NULL AND unix_time IS NOT NULL AND lane IS NOT NULL AND dist IS NOT NULL
),
ticks AS (
    SELECT highway, plate, CAST(floor(unix_time / 2) AS BIGINT) AS tick, unix_time, dist, lane, in_lane,
           row_number() OVER (PARTITION BY highway, plate, CAST(floor(unix_time / 2) AS BIGINT)
                              ORDER BY unix_time DESC, dist DESC, lane DESC, in_lane DESC NULLS LAST) AS rk
    FROM kept
),
snap AS (
    SELECT highway, plate, tick, unix_time, lane, dist,
           dist - lag(dist) OVER (PARTITION BY highway, plate ORDER BY tick) AS step
    FROM ticks WHERE rk = 1 AND coalesce(in_lane, true)
)
SELECT highway, tick, lane, dist, CAST(count(*) AS BIGINT) AS vehicles,
       CASE WHEN count(*) = 1 THEN 'single' WHEN count(*) <= 5 THEN 'crowded' ELSE 'jammed' END AS class
FROM snap GROUP BY ALL
