"""Forecasting, scoring and recommendation models trained on sales data."""
