"""Retail demand forecasting on Spark, from raw sales files to a coherent plan with cost estimates."""

__version__ = "0.1.0"
