"""Price histories, price reports and price analytics from point-of-sale line items, built on PySpark."""

__version__ = "0.1.0"
