"""Shared column expressions. All are evaluated in the JVM, with no Python UDFs."""
