"""Structured Streaming versions of the payroll, ledger and workbook jobs.

Each job takes a streaming DataFrame, keeps its state in Spark's state store under a checkpoint
location, and publishes each micro-batch as a new version under an output folder. Restarting from the same
checkpoint continues where the previous run stopped, and a micro-batch that is already published is left
alone, so a stop at any point gives the same final tables.
"""
