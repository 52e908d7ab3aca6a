"""spcflow: manufacturing quality and statistical process control analytics on Spark.

The package turns machine signals, production lots, maintenance events, metrology
inspections, SPC rules, alerts and notifications into fleet reports, guarded loads,
table updates and change feeds. Every public function takes and returns Spark
DataFrames (or starts a Structured Streaming query) and leaves the physical plan to
Catalyst.

Layout:

- ``spcflow.functions``: column expressions (status, percent change, labels, rounding).
- ``spcflow.sources``: typed scans of tables, document and delimited exports; writes.
- ``spcflow.operators``: generic table operators (ranges, search, paging, nesting,
  key handling, validation, patching, source precedence, sized broadcasts).
- ``spcflow.plans``: the domain reports and jobs, one module per area.
- ``spcflow.streaming``: change feeds and stateful streams.
"""

__version__ = "0.1.0"
