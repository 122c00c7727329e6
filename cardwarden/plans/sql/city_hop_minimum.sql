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
, first_day AS (
  SELECT min(day) AS day FROM run_days
), terminals AS (
  SELECT terminal_id, terminal_type, terminal_city, terminal_address
  FROM terminal_drops
  WHERE CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})\.[^.]+$', 1), '%Y%m%d') AS DATE) = (SELECT day FROM first_day)
), seq AS (
  SELECT v.trans_id, v.trans_date, v.card_num, t.terminal_city,
         coalesce(lead(t.terminal_city) OVER w, 'нет данных') AS next_city,
         lead(v.trans_date) OVER w AS next_date
  FROM valid v LEFT JOIN terminals t ON v.terminal = t.terminal_id
  WHERE v.file_day = (SELECT day FROM first_day)
  WINDOW w AS (PARTITION BY v.card_num
               ORDER BY v.trans_date NULLS FIRST, v.trans_id NULLS FIRST, v.amt NULLS FIRST,
                        v.oper_result NULLS FIRST, v.oper_type NULLS FIRST, v.terminal NULLS FIRST,
                        t.terminal_city NULLS FIRST, t.terminal_type NULLS FIRST,
                        t.terminal_address NULLS FIRST)
)
-- First day only: rows followed on the same card within an hour by a row in another city.
SELECT trans_id, trans_date, card_num, terminal_city, next_city
FROM seq
WHERE terminal_city IS NOT NULL AND terminal_city <> next_city
  AND next_date - trans_date < INTERVAL 1 HOUR
