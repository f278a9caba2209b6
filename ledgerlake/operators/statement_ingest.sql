WITH st AS (
  SELECT symbol, report_type, report_date, item, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, announce_date FROM fin_statements),
stmts AS (
  SELECT symbol, report_type, report_date, item, value, announce_date, n_versions
  FROM (SELECT *, count(*) OVER (PARTITION BY symbol, report_type, report_date, item) AS n_versions,
               row_number() OVER (PARTITION BY symbol, report_type, report_date, item
                                  ORDER BY announce_date DESC, value DESC NULLS LAST) AS rn
        FROM st) t WHERE rn = 1)
SELECT * FROM stmts
