"""Models trained on sales data. Predictions are returned alongside actuals for evaluation."""
