"""Account analytics for a retail brokerage, on Apache Spark.

- ``functions``: column expressions (returns, ratios, monthly features, text parsing).
- ``sources``: table specs, readers and persisted tables.
- ``operators``: DataFrame transformations.
- ``models``: segmentation, survival, transition, revenue and uplift models.
- ``plans``: jobs and reports that take a session and a data directory.
- ``streaming``: tables updated incrementally from a streaming source.
- ``llm``: text corpus preprocessing for language models; nothing else depends on it.
"""

__version__ = "0.1.0"
