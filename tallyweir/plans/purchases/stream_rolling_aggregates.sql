SELECT * FROM monthly_rolling_aggregates
