-- Occurrences of each space-separated token of the message texts.
SELECT token, count(*) AS occurrences
FROM (SELECT unnest(string_split(value, ' ')) AS token FROM report_changes)
WHERE token <> ''
GROUP BY token
