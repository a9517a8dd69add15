"""Load, validate, report on and model metered cab trips with Apache Spark."""

__version__ = "0.1.0"
