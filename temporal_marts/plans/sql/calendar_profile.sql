-- Profile of the 181-day calendar from 2024-01-01.
WITH cal AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2024-01-01', DATE '2024-01-01' + 181, INTERVAL 1 DAY))
SELECT CAST(count(*) AS BIGINT) AS total_dates,
       min(d) AS start_date,
       max(d) AS end_date,
       CAST(sum(CASE WHEN d = last_day(d) THEN 1 ELSE 0 END) AS BIGINT) AS month_end_count,
       CAST(sum(CASE WHEN dayofweek(d) = 0 THEN 1 ELSE 0 END) AS BIGINT) AS week_end_count,
       CAST(sum(CASE WHEN dayofweek(d) = 1 THEN 1 ELSE 0 END) AS BIGINT) AS week_start_count
FROM cal
