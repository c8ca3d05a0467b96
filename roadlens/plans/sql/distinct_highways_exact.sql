SELECT CAST(count(DISTINCT highway) AS BIGINT) AS highways FROM position_reports
