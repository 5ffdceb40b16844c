"""eventloom: keyed-event analytics on Spark.

Jobs clean and reshape JSON event feeds, route them to several outputs,
compute running and windowed aggregates, enrich events with the table state
that held when they arrived, and pair events that happen close together in
time.  Every job is a DataFrame plan, so the same code runs on a laptop and on
a cluster; streaming variants use Structured Streaming with checkpoints.
"""

__version__ = "0.1.0"
