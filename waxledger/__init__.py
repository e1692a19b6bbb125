"""Load, maintain and analyse the catalog of a record collectors' exchange on Spark."""

__version__ = "0.1.0"
