"""complaintlens: complaint analytics for a retail bank, built on Spark DataFrames.

The library answers three questions about customer complaints, and many views of
them, as lazy Spark DataFrames:

* stability: per product and month, complaints against the number the bank
  tolerates for its active customers;
* feature support: per product, month and feature, the rating each feature's
  support earns for its service cost, and which features fall below or cost
  more than their product's average;
* channel preference: per product, support channels ranked by rating.

Subpackages:

* ``functions``  - Column expressions: parsing of raw text fields, formatting.
* ``sources``    - readers and writers: Parquet tables, CSV exports, uploads.
* ``operators``  - DataFrame -> DataFrame building blocks and the reports.
* ``plans``      - whole jobs of the form ``job(spark, folder) -> DataFrame``.
* ``streaming``  - Structured Streaming jobs over the complaint feed.
"""

__version__ = "0.1.0"
