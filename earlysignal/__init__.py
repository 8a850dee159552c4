"""earlysignal: early product-traction analytics over review logs, built on Spark.

The library turns a raw review log and a catalogue snapshot into curated tables,
leakage-safe per-family features, later-window labels, rankers and their
evaluation. Every job is a DataFrame transformation that Spark plans and runs.
"""

__version__ = "0.1.0"
