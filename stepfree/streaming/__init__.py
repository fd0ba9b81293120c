"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job processes the available data and stops; the next run on the same lake resumes from its checkpoint.
Corrections arrive months late, so no job uses a watermark or drops late rows. State bounded by the number of
stops is kept in Spark's state store. State that grows with the row count is kept in keyed Parquet tables, to which
each micro-batch writes only its changes.
"""
