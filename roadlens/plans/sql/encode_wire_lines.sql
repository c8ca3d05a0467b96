WITH docs AS (
    SELECT * FROM position_reports
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY stored_at) = 1
)
SELECT _id, concat_ws(',', highway, plate, CAST(CAST(unix_time AS DECIMAL(38, 6)) AS VARCHAR),
                      CAST(lane AS VARCHAR), CAST(dist AS VARCHAR), CASE WHEN in_lane THEN 'True' ELSE 'False' END) AS value
FROM docs
WHERE highway IS NOT NULL AND plate IS NOT NULL AND unix_time IS NOT NULL AND lane IS NOT NULL
  AND dist IS NOT NULL AND in_lane IS NOT NULL AND NOT contains(highway, ',') AND NOT contains(plate, ',')
