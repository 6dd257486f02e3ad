"""Batch and streaming intrusion detection on network flows with Apache Spark."""

__version__ = "0.2.0"
