-- Fiscal calendar (years start on 1 July) over 181 days from 2024-01-01.
WITH cal AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2024-01-01', DATE '2024-01-01' + 181, INTERVAL 1 DAY)),
p AS (SELECT d, ((month(d) - 7 + 12) % 12) + 1 AS period FROM cal)
SELECT d AS as_of,
       CAST(year(d + INTERVAL 6 MONTH) AS SMALLINT) AS fiscal_year,
       CAST((period - 1) // 3 + 1 AS SMALLINT) AS fiscal_quarter,
       CAST(period AS SMALLINT) AS fiscal_period,
       CAST(CASE WHEN d = last_day(d) THEN 1 ELSE 0 END AS SMALLINT) AS fiscal_period_lastday,
       CAST(CASE WHEN d = last_day(d) AND period % 3 = 0 THEN 1 ELSE 0 END AS SMALLINT) AS fiscal_quarter_lastday,
       CAST(CASE WHEN d = last_day(d) AND period = 12 THEN 1 ELSE 0 END AS SMALLINT) AS fiscal_year_lastday
FROM p
