-- Valid rows of every dropped transaction file, typed, with the day stamped on the file.
WITH drops AS (
  SELECT *, CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})\.[^.]+$', 1), '%Y%m%d') AS DATE) AS file_day
  FROM transaction_drops
), valid AS (
  SELECT trans_id, CAST(try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS trans_date,
         card_num, oper_type, CAST(replace(amount, ',', '.') AS DECIMAL(18,2)) AS amt, oper_result,
         terminal, file_name, file_day
  FROM drops
  WHERE regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND (amount IS NULL OR regexp_full_match(amount, '[0-9]+(,[0-9]{1,2})?'))
), run_days AS (
  SELECT DISTINCT file_day AS day FROM drops WHERE file_day IS NOT NULL
), committed AS (
  -- a day commits when its file has at least one valid row
  SELECT DISTINCT file_day AS day FROM valid WHERE file_day IS NOT NULL
), last_day AS (
  SELECT max(day) AS day FROM run_days
), blacklist AS (
  SELECT *, CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})\.[^.]+$', 1), '%Y%m%d') AS DATE) AS file_day
  FROM blacklist_drops
), marks AS (
  -- each watermark is the largest value staged by any committed day, or its start value
  SELECT 'cards' AS source, max(coalesce(update_dt, create_dt)) AS v FROM card_src WHERE snap_dt IN (SELECT day FROM committed)
  UNION ALL SELECT 'accounts', max(coalesce(update_dt, create_dt)) FROM account_src WHERE snap_dt IN (SELECT day FROM committed)
  UNION ALL SELECT 'clients', max(coalesce(update_dt, create_dt)) FROM client_src WHERE snap_dt IN (SELECT day FROM committed)
  UNION ALL SELECT 'blacklist', CAST(max(entry_date) AS TIMESTAMP) FROM blacklist WHERE file_day IN (SELECT day FROM committed)
  UNION ALL SELECT 'transactions', max(trans_date) FROM valid WHERE file_day IN (SELECT day FROM committed)
)
SELECT source, greatest(TIMESTAMP '1900-01-01 00:00:00', v) AS last_update_dttm
FROM marks
WHERE source = 'cards'
