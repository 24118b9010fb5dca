"""Forecasting, classification and clustering with MLlib, using features built in Spark."""
