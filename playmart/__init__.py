"""A Spark song-play warehouse that builds a star schema and reports from raw log and song files."""

__version__ = "0.1.0"
