"""Scale-out measurements of a mailing-list server's operational tables on Spark."""

__version__ = "0.1.0"
