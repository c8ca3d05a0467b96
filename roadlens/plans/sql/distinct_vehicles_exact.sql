SELECT CAST(count(DISTINCT plate) AS BIGINT) AS vehicles FROM position_reports
