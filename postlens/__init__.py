"""Cluster social media posts by caption text with Apache Spark."""

__version__ = "0.2.0"
