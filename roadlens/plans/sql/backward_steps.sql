WITH docs AS (
    SELECT * FROM position_reports
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY stored_at) = 1
),
kept AS (
    SELECT * FROM docs
    WHERE plate IS NOT NULL AND unix_time IS NOT NULL AND lane IS NOT NULL AND dist IS NOT NULL
),
ord AS (
    SELECT highway, plate, unix_time, dist, lane, in_lane, _id,
           lag(unix_time) OVER w AS pt, lag(dist) OVER w AS pd, lag(lane) OVER w AS pl,
           coalesce(lag(in_lane) OVER w = false, false) AS pe,
           row_number() OVER w AS seq
    FROM kept
    WINDOW w AS (PARTITION BY highway, plate ORDER BY unix_time, dist, lane, _id)
),
flag AS (
    SELECT *, (pt IS NULL OR pe OR unix_time - pt > 40) AS first_in_trip FROM ord
),
pts AS (
    SELECT *,
           sum(CASE WHEN first_in_trip THEN 1 ELSE 0 END)
               OVER (PARTITION BY highway, plate ORDER BY seq ROWS UNBOUNDED PRECEDING) AS trip,
           CASE WHEN NOT first_in_trip THEN pt END AS prev_unix_time,
           CASE WHEN NOT first_in_trip THEN pd END AS prev_dist,
           CASE WHEN NOT first_in_trip THEN pl END AS prev_lane
    FROM flag
)
SELECT highway, plate, unix_time, prev_dist, dist, unix_time = prev_unix_time AS same_time
FROM pts WHERE prev_dist IS NOT NULL AND dist < prev_dist
