WITH docs AS (
    SELECT * FROM position_reports
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY stored_at) = 1
),
kept AS (
    SELECT * FROM docs
    WHERE plate IS NOT NULL AND unix_time IS NOT NULL AND lane IS NOT NULL AND dist IS NOT NULL
),
win AS (
    SELECT highway, plate, unix_time, dist, lane, _id,
           CAST(floor(unix_time / 15) AS BIGINT) * 15 - 15 * k AS window_start
    FROM kept, range(2) AS t(k)
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY highway, plate, window_start
                              ORDER BY unix_time DESC, dist DESC, lane DESC, _id DESC) AS rk,
           count(*) OVER (PARTITION BY highway, plate, window_start) AS n
    FROM win
),
p AS (
    SELECT highway, plate, window_start, max(n) AS n_points,
           max(unix_time) FILTER (WHERE rk = 1) AS t1, max(dist) FILTER (WHERE rk = 1) AS d1,
           max(lane) FILTER (WHERE rk = 1) AS l1,
           max(unix_time) FILTER (WHERE rk = 2) AS t2, max(dist) FILTER (WHERE rk = 2) AS d2,
           max(unix_time) FILTER (WHERE rk = 3) AS t3, max(dist) FILTER (WHERE rk = 3) AS d3
    FROM ranked WHERE rk <= 3
    GROUP BY highway, plate, window_start
),
s AS (
    SELECT *, t1 - t2 AS delta_time,
           CASE WHEN t1 - t2 <> 0 THEN CAST(d1 - d2 AS DOUBLE) / (t1 - t2) END AS speed,
           CASE WHEN t2 - t3 <> 0 THEN CAST(d2 - d3 AS DOUBLE) / (t2 - t3) END AS prev_speed
    FROM p
),
a AS (
    SELECT *, CASE WHEN delta_time <> 0 THEN (speed - prev_speed) / delta_time END AS acceleration FROM s
),
kin AS (
    SELECT highway, plate, window_start, window_start + 30 AS window_end, CAST(n_points AS BIGINT) AS n_points,
           t1 AS last_time, d1 AS dist, l1 AS lane, delta_time, speed, prev_speed, speed > 3.0 AS is_speeding,
           acceleration, CAST(d1 AS DOUBLE) + speed * 0.5 + acceleration * 0.125 AS future_position
    FROM a
)
SELECT highway, plate, window_start, lane, dist, future_position,
       lead(plate) OVER w AS next_plate,
       coalesce(future_position >= lead(future_position) OVER w, false) AS is_risky
FROM kin
WINDOW w AS (PARTITION BY highway, window_start, lane ORDER BY dist, plate)
