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
),
pairs AS (SELECT a.highway, a.tick, a.plate, a.lane, a.dist, a.step, b.plate AS blocker_plate, b.dist AS blocker_dist,
                 row_number() OVER (PARTITION BY a.highway, a.tick, a.plate ORDER BY b.dist, b.plate) AS rk
          FROM snap a JOIN snap b ON a.highway = b.highway AND a.tick = b.tick AND a.lane = b.lane
          WHERE a.step IS NOT NULL AND b.plate <> a.plate AND b.dist > a.dist AND b.dist <= a.dist + a.step)
SELECT highway, tick, plate, lane, dist, step, blocker_plate, blocker_dist FROM pairs WHERE rk = 1
