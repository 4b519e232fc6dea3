"""Spark jobs for vulnerability and patch analytics across a fleet of endpoints."""

from fleetsift.context import JobContext
from fleetsift.settings import Settings

__all__ = ["JobContext", "Settings"]
