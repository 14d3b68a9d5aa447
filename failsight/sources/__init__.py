"""Reading stored tables and topics, writing topics, and the keyed alert
stores (Parquet folder, catalog table)."""
