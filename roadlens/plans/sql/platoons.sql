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
o AS (SELECT *, CASE WHEN dist - lag(dist) OVER w <= 2 THEN 0 ELSE 1 END AS nw
      FROM snap WINDOW w AS (PARTITION BY highway, tick, lane ORDER BY dist, plate)),
r AS (SELECT *, sum(nw) OVER (PARTITION BY highway, tick, lane ORDER BY dist, plate ROWS UNBOUNDED PRECEDING) AS run FROM o),
b AS (SELECT *, row_number() OVER (PARTITION BY highway, tick, lane, run ORDER BY dist DESC, plate DESC) AS back FROM r)
SELECT highway, tick, lane, max(plate) FILTER (WHERE back = 1) AS head_plate, CAST(count(*) AS BIGINT) AS vehicles,
       min(dist) AS dist_from, max(dist) AS dist_to
FROM b GROUP BY highway, tick, lane, run HAVING count(*) >= 3
