"""Star-schema warehouses for daily weather and retail orders, built on PySpark."""

__version__ = "0.1.0"
