"""Workforce metrics implemented as DataFrame transformations."""
