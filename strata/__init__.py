"""strata: layered (bronze / silver / gold) refinement of a brewery directory on Spark.

A daily feed delivers full snapshots of a brewery directory. strata keeps a
type 2 history of every record (bronze), a cleansed current-state table with a
freshness guard (silver, type 1), location counts (gold), data-quality gates,
feed diagnostics and analytics over the orchestrator's run log.

Subpackages:

- ``functions``: column expressions (cleansing, change predicates, geometry).
- ``sources``: reading and writing tables, JSON landings and the paged feed.
- ``operators``: DataFrame-to-DataFrame building blocks (merges, aggregates,
  gates, run-log and feed analytics, geo and entity matching).
- ``plans``: ready-to-run queries over a folder of tables, ``fn(spark, tables_dir)``.
- ``streaming``: the same jobs driven by Structured Streaming.
"""

__all__ = ["spec"]
