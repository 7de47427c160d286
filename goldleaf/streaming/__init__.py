"""Structured Streaming jobs: incremental bronze ingest of landing files,
gold tables kept current as files arrive, and the deduplicated audit stream
with its hourly counts.  Every query keeps a checkpoint, so a stop and restart
neither loses nor repeats input; nothing is dropped for lateness."""
