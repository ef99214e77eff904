"""Cost, price and churn analytics for rental fleets, on PySpark."""

__version__ = "0.1.0"
