"""Daily price forecasting, backtesting and experiment reporting on Apache Spark."""

__version__ = "0.1.0"
