"""Demand forecasts, regression and clustering on Spark."""
