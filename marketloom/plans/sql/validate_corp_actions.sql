SELECT action_id, len(f) = 0 AS valid, f AS failed FROM (SELECT action_id, list_filter([
  CASE WHEN action_type IS NULL OR action_type NOT IN ('DIVIDEND', 'SPLIT', 'BONUS', 'RIGHTS', 'BUYBACK') THEN 'action_type' END,
  CASE WHEN ex_date IS NULL THEN 'ex_date_missing' END,
  CASE WHEN ex_date < announcement_date THEN 'ex_before_announcement' END,
  CASE WHEN action_type IN ('SPLIT', 'BONUS', 'RIGHTS') AND NOT coalesce(regexp_full_match(regexp_replace(ratio, '\s', '', 'g'), '[0-9]+:[0-9]+')
    AND TRY_CAST(split_part(regexp_replace(ratio, '\s', '', 'g'), ':', 1) AS BIGINT) > 0 AND TRY_CAST(split_part(regexp_replace(ratio, '\s', '', 'g'), ':', 2) AS BIGINT) > 0, false) THEN 'ratio' END,
  CASE WHEN action_type = 'DIVIDEND' AND NOT coalesce(dividend_per_share > 0, false) THEN 'dividend' END], lambda x: x IS NOT NULL) AS f FROM corp_actions)
