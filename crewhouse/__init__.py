"""A workforce warehouse and chat monitor on Spark."""

__version__ = "0.1.0"
