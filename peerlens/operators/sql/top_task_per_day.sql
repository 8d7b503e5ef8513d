WITH g AS (SELECT date, task, count(task) AS n FROM checks GROUP BY date, task),
     m AS (SELECT date, task, n, max(n) OVER (PARTITION BY date) AS top FROM g)
SELECT date, task FROM m WHERE n = top ORDER BY date DESC NULLS FIRST
