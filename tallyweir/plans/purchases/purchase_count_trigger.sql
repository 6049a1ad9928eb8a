SELECT month_name, n, seq, total, average FROM monthly_running_average WHERE n % 5 = 0
