"""flowtally: subscriber traffic analytics on Apache Spark.

Reads tab-separated access-gateway logs (plain or compressed, many small
files or few large ones), totals each phone's upload and download traffic,
ranks phones by usage, splits results by phone prefix and writes them as
tab-separated text. Every step is a Spark DataFrame plan, so it runs the same
on a laptop and on a cluster.
"""

__version__ = "0.1.0"
