WITH spans AS (
    SELECT DISTINCT ledger, branch,
           date_trunc('month', min(created) OVER (PARTITION BY ledger, branch)) AS first_month,
           max(coalesce(closing, created)) OVER (PARTITION BY ledger) AS last_event
    FROM row_lifetimes
), calendar AS (
    SELECT ledger, branch,
           unnest(generate_series(first_month, last_event, INTERVAL 1 MONTH))::DATE AS month_start
    FROM spans
)
SELECT ledger, branch, month_start,
       count(*) FILTER (date_trunc('month', created) = month_start) AS opened,
       count(*) FILTER (date_trunc('month', closing) = month_start) AS closed,
       count(*) FILTER (date_trunc('month', created) <= month_start)
           - count(*) FILTER (date_trunc('month', closing) <= month_start) AS open_at_end
FROM calendar JOIN row_lifetimes USING (ledger, branch)
GROUP BY ledger, branch, month_start
