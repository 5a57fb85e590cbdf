"""quarry: PySpark jobs that turn landed JSON and HTML into bronze, silver and gold tables.

Modules:
- ``sources``    parse landed payloads (webhook JSON, API responses, HTML pages) into rows
- ``functions``  Column expressions shared by the operators (ages, labels, percentages, URLs)
- ``operators``  DataFrame -> DataFrame building blocks (swaps, signals, PnL, screening,
                 indicators, procurement, quality checks, table updates, exports)
- ``plans``      whole jobs composed from the operators
- ``streaming``  Structured Streaming forms of the incremental jobs
"""

__all__ = ["session"]
