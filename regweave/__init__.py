"""Infer gene regulatory networks from single-cell expression and accessibility on Apache Spark."""

from regweave.settings import PERMISSIVE, STRICT, Settings

__all__ = ["PERMISSIVE", "STRICT", "Settings"]
__version__ = "0.1.0"
