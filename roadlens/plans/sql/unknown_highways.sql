WITH docs AS (
    SELECT * FROM position_reports
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY stored_at) = 1
),
seen AS (SELECT highway, CAST(count(*) AS BIGINT) AS reports, CAST(count(DISTINCT plate) AS BIGINT) AS plates
         FROM docs GROUP BY highway),
cat AS (SELECT lower(trim(regexp_replace(highway, '\s+', ' ', 'g'))) AS k, min(highway) AS likely
        FROM highways GROUP BY 1)
SELECT s.highway, s.reports, s.plates, cat.likely
FROM seen s LEFT JOIN cat ON lower(trim(regexp_replace(s.highway, '\s+', ' ', 'g'))) = cat.k
WHERE s.highway NOT IN (SELECT highway FROM highways)
