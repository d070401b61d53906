"""Forecasting, estimation and clustering models fitted to the reports."""
