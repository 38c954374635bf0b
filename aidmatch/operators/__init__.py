"""DataFrame transformations for decoding, ingestion, matching, graph algorithms and nearest-site search."""
