"""tidemart: a retail sales lakehouse flow expressed as Spark DataFrame jobs.

Raw sales file lines and intake submissions are typed, validated and landed
in an append-only bronze table, cleaned and deduplicated into a keyed silver
table, enriched with the product catalog and published as daily marts.  Every
step is a plain ``DataFrame -> DataFrame`` operator (``tidemart.operators``)
or a small job that composes operators with table writes (``tidemart.plans``).
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
