"""Column expressions: event JSON and alert envelope codecs, alert ids, time
buckets, address checks, reproducible random draws and name normalisation."""
