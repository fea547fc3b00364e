"""Keep destination tables in sync with their source, and verify that they match.

Change feeds are validated and merged into shadow tables (``feed``, ``streaming``), destinations are
reconciled with the shadow tables (``reconcile``), and source and destination are compared (``verify``).
"""

__version__ = "0.1.0"
