SELECT fix_id AS id, arg_min(answered, seq) AS accepted
FROM review_answers
WHERE regexp_full_match(answer, '[\t-\r\x85\pZ]*[yY][\t-\r\x85\pZ]*')
GROUP BY fix_id
