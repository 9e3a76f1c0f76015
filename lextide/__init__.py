"""lextide: text and named-entity analytics on Spark tables and streams.

Lines of text and topic messages are split into words or tagged for person,
organization and place names, then counted as final totals, per-record running
counts, fixed-size count windows or sliding time windows.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
