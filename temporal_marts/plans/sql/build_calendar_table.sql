-- The written calendar table: 181 days from 2024-01-01 with date parts and period-end flags.
SELECT CAST(d AS DATE) AS as_of,
       CAST(year(d) AS SMALLINT) AS year,
       CAST(month(d) AS SMALLINT) AS month,
       strftime(d, '%b') AS month_name,
       CAST(day(d) AS SMALLINT) AS day_of_month,
       CAST(dayofweek(d) AS VARCHAR) AS day_of_week,
       strftime(d, '%a') AS day_name,
       CAST(weekofyear(d) AS SMALLINT) AS week_of_year,
       CAST(dayofyear(d) AS SMALLINT) AS day_of_year,
       CAST(CASE WHEN CAST(d AS DATE) = last_day(d) THEN 1 ELSE 0 END AS SMALLINT) AS month_lastday,
       CAST(CASE WHEN dayofweek(d) = 0 THEN 1 ELSE 0 END AS SMALLINT) AS week_lastday,
       CAST(CASE WHEN dayofweek(d) = 1 THEN 1 ELSE 0 END AS SMALLINT) AS week_firstday
FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2024-01-01', DATE '2024-01-01' + 181, INTERVAL 1 DAY))
