"""Spark pipelines that turn raw retail price report pages into validated, published data marts."""

__version__ = "0.1.0"
