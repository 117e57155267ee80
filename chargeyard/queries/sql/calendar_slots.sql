SELECT TIMESTAMP '2026-07-01' + to_minutes(15 * n) AS date_time_15min, n FROM range(2880) slots(n)
