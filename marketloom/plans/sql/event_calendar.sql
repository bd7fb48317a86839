SELECT DISTINCT symbol, ex_date AS event_date, action_type AS event_type FROM corp_actions WHERE ex_date IS NOT NULL
UNION SELECT DISTINCT symbol, result_date, 'RESULTS' FROM quarterly_results
