"""ordertrail: retail order-line analytics on Spark.

The library turns an export of online-shop order lines into the reports an
analytics team runs on it: loading and typing landed text, data-quality
audits, cleaning, descriptive statistics, revenue trends, RFM customer
segments, loyalty tiers, cohort retention, basket affinity, and category,
payment, geography and return reports.

Layout:

* ``ordertrail.sources``   - readers for the order tables, raw text and CSV,
                             and the table publisher.
* ``ordertrail.functions`` - column expressions shared by every report
                             (line revenue, valid-line filter, exact rounding,
                             strict text parsing).
* ``ordertrail.operators`` - DataFrame-to-DataFrame operators, one per report.
* ``ordertrail.plans``     - jobs of ``(spark, tables_dir)`` that read the
                             tables, run operators and publish results.
* ``ordertrail.streaming`` - the incremental feed load and running totals.
"""

__all__ = ["schema", "session"]
