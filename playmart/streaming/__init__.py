"""Structured Streaming jobs that keep warehouse tables up to date.

Data can arrive days late and must not be dropped, so these jobs use no watermarks. They keep state
in their own tables, partitioned so that a batch reads only the partitions it can affect. Each job
returns its started query. Without an ``interval``, the query processes all available input and
stops, and the next run resumes from the checkpoint.
"""
