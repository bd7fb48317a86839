SELECT source, split_part(error_msg, ':', 1) AS err_class, count(*) AS n
FROM scraper_runs WHERE error_msg IS NOT NULL GROUP BY ROLLUP (source, split_part(error_msg, ':', 1))
