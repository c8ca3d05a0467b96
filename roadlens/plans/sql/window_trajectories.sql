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
)
SELECT highway, plate, window_start, window_start + 30 AS window_end, CAST(count(*) AS BIGINT) AS n_points,
       list({'unix_time': unix_time, 'dist': dist, 'lane': lane} ORDER BY unix_time, dist, lane, _id) AS position
FROM win GROUP BY highway, plate, window_start
