"""Spark jobs that help a library process its backlog of uncatalogued items."""

__version__ = "0.1.0"
