-- Transaction ids carried by two or more dropped rows; identical when every copy agrees
-- outside file_name, NULL equal to NULL.
SELECT trans_id, count(*) AS n_rows, count(DISTINCT file_name) AS n_files,
       count(DISTINCT struct_pack(transaction_date, amount, card_num, oper_type, oper_result, terminal)) = 1
         AS identical
FROM transaction_drops
GROUP BY trans_id
HAVING count(*) >= 2
