"""Spark jobs for a market-tick feed: validation and quarantine of topic records, the
archive and live consumers, per-ticker logs with retention, and what viewers read.

Jobs live in ``ticklake.jobs``; the building blocks in ``functions``, ``operators``,
``plans``, ``sources`` and ``streaming``.
"""

__version__ = "0.1.0"
