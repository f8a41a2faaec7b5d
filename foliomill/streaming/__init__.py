"""Tables maintained incrementally by Structured Streaming from snapshot and label feeds.

Late rows and corrections must be processed however late they arrive, so there is no watermark.
History is therefore kept in partitioned Parquet rather than in the state store, and each
micro-batch reads only the history that it affects.
"""
