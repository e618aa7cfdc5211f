"""A daily data lake and its analytics for an electricity retailer, built on PySpark."""

from wattlake.sources.lake import Lake

__all__ = ["Lake"]
