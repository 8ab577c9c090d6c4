-- Arrivals after noon of their business day and the day whose run takes them.
SELECT landing_id, file_name, run_date, landed_at, taken_on, CAST(taken_on - run_date AS INT) AS days_late FROM (
  SELECT *, CASE WHEN landed_at <= CAST(landed_at AS DATE) + INTERVAL 12 HOUR THEN CAST(landed_at AS DATE)
                 ELSE CAST(landed_at AS DATE) + 1 END AS taken_on
  FROM feed_files WHERE landed_at > run_date + INTERVAL 12 HOUR)
