"""Training, scoring, explaining and evaluating utilization forecasts with Spark ML."""

PREDICTION = "predicted_utilization_pct"
