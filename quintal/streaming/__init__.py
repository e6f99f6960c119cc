"""Structured Streaming jobs: incremental ingestion, a live monthly trend and
continuous price estimates.  Each keeps its progress in a checkpoint under the
session's shared folder and resumes after a stop without losing or repeating rows.
"""
