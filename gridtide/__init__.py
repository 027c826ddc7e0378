"""A Spark data lake for half-hourly grid emission intensity and the underlying fuel catalogues."""

__version__ = "0.1.0"
