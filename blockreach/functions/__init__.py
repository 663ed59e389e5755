"""Row-level expressions, none of which trigger a shuffle.

``summary_json``, ``tiers`` and ``geometry`` take and return Columns. The other modules build the
Spark SQL expression strings used by the operators; see ``sql``.
"""
