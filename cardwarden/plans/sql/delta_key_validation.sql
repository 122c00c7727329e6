-- Keys occurring in two or more rows of one day's snapshot or terminal file.
WITH keys AS (
  SELECT snap_dt AS run_day, 'cards' AS source, card_num AS key_value FROM card_src
  UNION ALL SELECT snap_dt, 'accounts', account FROM account_src
  UNION ALL SELECT snap_dt, 'clients', client_id FROM client_src
  UNION ALL SELECT CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})\.[^.]+$', 1), '%Y%m%d') AS DATE),
                   'terminals', terminal_id FROM terminal_drops
)
SELECT run_day, source, key_value, count(*) AS n
FROM keys
GROUP BY run_day, source, key_value
HAVING count(*) >= 2
