WITH st AS (
  SELECT symbol, report_type, report_date, item, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, announce_date FROM fin_statements),
stmts AS (
  SELECT symbol, report_type, report_date, item, value, announce_date, n_versions
  FROM (SELECT *, count(*) OVER (PARTITION BY symbol, report_type, report_date, item) AS n_versions,
               row_number() OVER (PARTITION BY symbol, report_type, report_date, item
                                  ORDER BY announce_date DESC, value DESC NULLS LAST) AS rn
        FROM st) t WHERE rn = 1),
req AS (SELECT request_id, CASE WHEN regexp_matches(lower(stock_code), '^s[hz][0-9]+$') THEN lower(stock_code) WHEN regexp_matches(lower(stock_code), '^[0-9]{6}$') AND starts_with(lower(stock_code), '6') THEN 'sh' || lower(stock_code) WHEN regexp_matches(lower(stock_code), '^[0-9]{6}$') THEN 'sz' || lower(stock_code) END AS symbol, CASE WHEN report_type IS NULL THEN 'balance_sheet' WHEN report_type IN ('balance_sheet', '资产负债表') THEN 'balance_sheet' WHEN report_type IN ('income', '利润表') THEN 'income' WHEN report_type IN ('cash_flow', '现金流量表') THEN 'cash_flow' END AS report_type FROM requests
        WHERE tool = 'issuer_finance')
SELECT r.request_id, s.symbol, s.report_type, s.report_date, s.item, s.value
FROM req r JOIN stmts s ON s.symbol = r.symbol AND s.report_type = r.report_type
