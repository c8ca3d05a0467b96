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
),
tr AS (
    SELECT *, row_number() OVER (PARTITION BY highway, plate, trip ORDER BY seq DESC) AS back,
              row_number() OVER (PARTITION BY highway, plate, trip ORDER BY seq) AS fwd
    FROM pts
),
trips AS (
    SELECT highway, plate,
           min(unix_time) AS trip_start, max(unix_time) AS trip_end, CAST(count(*) AS BIGINT) AS reports,
           max(dist) FILTER (WHERE fwd = 1) AS first_dist,
           max(dist) FILTER (WHERE back = 1) AS last_dist,
           coalesce(bool_or(in_lane = false) FILTER (WHERE back = 1), false) AS exited,
           CAST(count(*) FILTER (WHERE prev_lane IS NOT NULL AND prev_lane <> lane) AS BIGINT) AS lane_changes,
           max(lane) FILTER (WHERE back = 1) AS last_lane,
           coalesce(bool_or(prev_dist = dist) FILTER (WHERE back = 1), false) AS standstill
    FROM tr
    GROUP BY highway, plate, trip
),
known AS (SELECT * FROM trips WHERE highway IN (SELECT highway FROM highways))
SELECT a.plate, a.highway AS highway_a, a.trip_start AS start_a, b.highway AS highway_b, b.trip_start AS start_b,
       greatest(a.trip_start, b.trip_start) AS overlap_start, least(a.trip_end, b.trip_end) AS overlap_end
FROM known a JOIN known b ON a.plate = b.plate AND a.highway < b.highway AND a.trip_start <= b.trip_end AND b.trip_start <= a.trip_end
