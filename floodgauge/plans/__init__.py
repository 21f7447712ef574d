"""Batch analyses, organized by topic.

Each module defines *plans*, which are DataFrame transformations, and *jobs*, which take a
SparkSession and an input directory, run a plan and handle all I/O. Each topic's package
exports its jobs.
"""
