-- Distinct (vocab, token) with first line, id (line + 1 for api_calls) and repeat count.
SELECT vocab, token, CAST(min(line_no) AS INTEGER) AS first_line,
       CAST(min(line_no) + CASE WHEN vocab = 'api_calls' THEN 1 ELSE 0 END AS INTEGER) AS token_id,
       CAST(count(*) AS INTEGER) AS repeats
FROM vocab_lines GROUP BY vocab, token
