SELECT dataset, file_id, reason, count(*) AS rejected_rows, count(*) FILTER (reason = reject_reasons) AS sole_rows,
    count(*) / any_value(raw_rows) AS share
FROM (SELECT *, unnest(string_split(reject_reasons, ',')) AS reason FROM verdicts)
JOIN file_counts USING (dataset, file_id)
GROUP BY dataset, file_id, reason
