"""ledgerlake: Spark jobs over landed market, bond, macro and paper tables.

Every job reads whole landed tables (or tables Spark derives from them), answers a whole
table of requests at once, and returns a DataFrame. Rows are never gathered on the Spark
driver; only a few scalars come back (counts that prove a broadcast is small).
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
