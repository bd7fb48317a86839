WITH raw AS (
  SELECT symbol, industry, market_cap_cr,
    CASE WHEN sector IS NULL OR lower(trim(sector)) IN ('', '-', '--', 'n/a', 'na', 'nan', 'null', 'none') THEN NULL ELSE trim(sector) END AS t
  FROM securities WHERE is_active AND exchange = 'NSE'
), s AS (
  SELECT symbol, industry, market_cap_cr,
    CASE
      WHEN t IS NULL THEN NULL
      WHEN upper(t) IN ('FINANCIAL SERVICES', 'FIN SERV') THEN 'Financial Services'
      WHEN upper(t) IN ('BANKS', 'PRIVATE BANKS', 'PUBLIC SECTOR BANKS') THEN 'Banking'
      WHEN upper(t) IN ('IT', 'SOFTWARE & SERVICES') THEN 'Information Technology'
      WHEN upper(t) IN ('PHARMA', 'PHARMA & HEALTHCARE') THEN 'Pharmaceuticals'
      WHEN upper(t) = 'FMCG' THEN 'Consumer Goods'
      WHEN upper(t) IN ('OIL & GAS', 'POWER') THEN 'Energy'
      WHEN upper(t) IN ('METALS', 'METALS & MINING') THEN 'Metals & Mining'
      WHEN upper(t) = 'REALTY' THEN 'Real Estate'
      WHEN upper(t) = 'TELECOM' THEN 'Telecommunications'
      WHEN upper(t) = 'CONSUMER DURABLES' THEN 'Consumer Durables'
      WHEN upper(t) = 'AUTOMOBILE' THEN 'Automobile'
      WHEN upper(t) = 'AUTO ANCILLARIES' THEN 'Auto Ancillaries'
      ELSE array_to_string(list_transform(range(1, length(t) + 1), lambda i:
        CASE WHEN regexp_matches(substr(t, i, 1), '[A-Za-z]') AND (i = 1 OR NOT regexp_matches(substr(t, i - 1, 1), '[A-Za-z]'))
             THEN upper(substr(t, i, 1)) ELSE lower(substr(t, i, 1)) END), '')
    END AS sector
  FROM raw
)
SELECT 'industry' AS level, sector, industry, count(DISTINCT symbol) AS companies, sum(market_cap_cr) AS mcap_cr FROM s GROUP BY sector, industry
UNION ALL SELECT 'sector', sector, NULL, count(DISTINCT symbol), sum(market_cap_cr) FROM s GROUP BY sector
UNION ALL SELECT 'all', NULL, NULL, count(DISTINCT symbol), sum(market_cap_cr) FROM s
