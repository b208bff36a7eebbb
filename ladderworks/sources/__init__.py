"""Data sources and sinks: raw feeds, published tables, the catalog and the serving database."""
