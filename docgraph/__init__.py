"""docgraph: load streams and files of JSON product documents into a typed property graph on Spark.

The library decodes message feeds (product metadata, customer reviews and customer questions),
maps them onto a declared property graph (vertices and edges per label), upserts that graph into
Parquet tables so that retries and replays converge to the same graph, and serves the analytical
queries a data team runs over it: lookups, top-k reports, graph algorithms and load metrics.
"""
