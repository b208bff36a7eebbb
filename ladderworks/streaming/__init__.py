"""Streaming jobs that update tables incrementally as files arrive in the landing zone.

Each ``follow_*`` function processes the files that have arrived since its last run and then returns, so it can be
scheduled at any interval. The ``stream_*`` functions and ``incremental_match_ingest`` replay the stored feeds of a
data directory through the same code.

Late records are always accepted, so none of the streams uses a watermark.
"""
