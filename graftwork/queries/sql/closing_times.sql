SELECT ledger, branch,
       list_sort(list((epoch_us(closing) - epoch_us(created)) // 1000000)) AS durations
FROM row_lifetimes
WHERE closing IS NOT NULL
GROUP BY ledger, branch
