WITH ov AS (
  SELECT r.request_id, l.bond_code, l.bond_name, l.stock_code, l.stock_name, l.premium_pct, l.rating, l.issue_size, l.seq
  FROM requests r JOIN cb_listing l
    ON r.keyword IS NULL OR r.keyword = '' OR contains(l.bond_name, r.keyword) OR contains(l.stock_name, r.keyword)
  WHERE r.tool = 'cb_overview'),
terms AS (
  SELECT t.bond_code, t.bond_name AS bond_name_x, t.redeem_status, t.conversion_price, t.trigger_price,
         s.bond_name AS bond_name_y, s.years_left, s.ytm_pct
  FROM cb_redemption t LEFT JOIN cb_summary s ON s.bond_code = t.bond_code)
SELECT o.request_id, o.bond_code, o.bond_name, o.stock_code, o.premium_pct, o.seq, t.redeem_status,
       t.conversion_price, t.trigger_price, t.years_left, t.ytm_pct
FROM ov o LEFT JOIN terms t ON t.bond_code = o.bond_code
