SELECT amc_name, count(*) AS rows, (SELECT count(*) FROM nav_history) AS total_rows FROM nav_history WHERE amc_name IS NOT NULL
GROUP BY amc_name ORDER BY rows DESC, amc_name LIMIT 5
