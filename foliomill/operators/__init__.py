"""DataFrame-to-DataFrame transformations.

Argument names indicate the input an operator expects:

- ``raw``: a feed as delivered, including invalid and duplicate rows.
- ``daily``, ``states``, ``bars``: the current snapshots, labels and price bars, deduplicated to
  one valid row per key (see ``versions.get_current_rows``).
- ``matrix``: the feature table.

Deduplication is what makes windows partitioned by user or ticker safe: no matter how often an
account is resent, it has at most one row per calendar day.
"""
