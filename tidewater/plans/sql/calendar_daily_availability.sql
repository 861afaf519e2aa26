-- Available listing-days per date after 2022-12-20.
SELECT d AS date, dayname(d) AS weekday, count(*)::BIGINT AS n_available
FROM (SELECT try_strptime(date, '%Y-%m-%d')::DATE AS d FROM calendar WHERE available = 't')
WHERE d > DATE '2022-12-20'
GROUP BY d
