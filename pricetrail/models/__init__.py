"""Estimators, classifiers and forecasting models fitted to sales data."""
