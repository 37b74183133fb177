"""Marketplace analytics on Spark.

Raw feeds of a second-hand marketplace (users, listings, transactions,
events and weekly full extracts of active listings) land as bronze tables.
The package types and deduplicates them (staging), derives current state and
validity history (silver), builds a star schema (gold), checks its quality,
and answers sales, conversion and engagement questions through metric views
whose measures are defined once and evaluated at any grain.

Everything is expressed with the DataFrame API so that Catalyst plans it
and the work runs on the executors; Python only assembles plans.
"""

__version__ = "0.1.0"
