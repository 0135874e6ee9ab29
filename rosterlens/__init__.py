"""Workforce analytics on Spark: headcount, attrition, diversity, performance and attrition risk."""

__version__ = "0.1.0"
