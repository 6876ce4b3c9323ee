"""traction: Spark jobs that score collectible projects by their social traction.

Items are discovered from captured listing pages and marketplace responses,
enriched with account snapshots and posts, scored for sentiment, combined into
one weighted traction rating per item, and delivered to a serving table in
batch or through Structured Streaming. Every job is a function from
DataFrames to DataFrames; I/O happens only at the edges (``sources``,
``streaming`` and ``plans``).
"""

__version__ = "0.1.0"
