"""Forecasting, clustering and recommendation models trained on sales data."""
