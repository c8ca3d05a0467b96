WITH bound AS (SELECT max(epoch_us(stored_at)) / 1000000.0 - 60 AS until_time FROM position_reports),
kept AS (
    SELECT highway, plate, unix_time, coalesce(NOT in_lane, false) AS exited
    FROM position_reports, bound
    WHERE plate IS NOT NULL AND unix_time IS NOT NULL AND lane IS NOT NULL AND dist IS NOT NULL
      AND epoch_us(stored_at) / 1000000.0 - unix_time <= 60 AND unix_time < until_time
    QUALIFY row_number() OVER (PARTITION BY highway, plate, unix_time ORDER BY dist DESC, lane DESC, _id DESC) = 1
),
-- A state holds from its report until the next one, or until silence ends it.
states AS (
    SELECT highway, plate, unix_time AS since, CASE WHEN exited THEN 'exited' ELSE 'moving' END AS state FROM kept
    UNION ALL
    SELECT highway, plate, unix_time + pause AS since, silent AS state
    FROM (SELECT *, lead(unix_time) OVER (PARTITION BY highway, plate ORDER BY unix_time) AS next_time FROM kept) k, bound,
         (VALUES (4.0, 'stalled'), (44.0, 'cleared')) AS s(pause, silent)
    WHERE NOT exited AND unix_time + pause < least(coalesce(next_time, until_time), until_time)
)
SELECT highway, plate, since, state FROM states
QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY highway, plate ORDER BY since)
