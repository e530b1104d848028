"""Bronze, silver and gold layers and analytics for national exam microdata, on PySpark."""

__version__ = "0.1.0"
