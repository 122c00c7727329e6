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
)
, watermark AS (
  -- the watermark only ever rises to the latest change time staged, so after the
  -- committed days before the last day it is the latest change time of their snapshots
  SELECT greatest(TIMESTAMP '1900-01-01 00:00:00', max(coalesce(update_dt, create_dt))) AS w
  FROM account_src
  WHERE snap_dt IN (SELECT day FROM committed) AND snap_dt < (SELECT day FROM last_day)
)
-- Rows of the last day's snapshot changed strictly after the watermark.
SELECT account, valid_to, client, create_dt, update_dt
FROM account_src
WHERE snap_dt = (SELECT day FROM last_day)
  AND coalesce(update_dt, create_dt) > (SELECT w FROM watermark)
