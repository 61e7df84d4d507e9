"""upkeep: machine-availability analytics on Spark DataFrames.

Reads monitor traces of machine up and down intervals (raw text lines or typed
event tables) and computes uptime, availability reports, interval unions,
concurrency, rollups, data-quality checks, streaming state and fitted models,
all as lazy DataFrame plans that Catalyst optimizes and executors run.
"""
