"""Features, models and error metrics for forecasting station demand."""
