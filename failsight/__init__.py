"""failsight: security-event analytics on Spark.

Network events arrive as JSON on an event topic. failsight parses them,
finds brute-force login bursts (three or more failed logins from one source
address inside a 60 second window), publishes the resulting alerts as
self-describing JSON envelopes, stores them in a table keyed on ``alert_id``
and reports over events and alerts. Every job is a Spark DataFrame plan, so
the same code runs on a laptop and on a large cluster; the streaming jobs use
Structured Streaming with checkpoints.

Layout:

* ``failsight.sources``   reading tables and topics, writing sinks
* ``failsight.functions`` column expressions (JSON codecs, ids, addresses)
* ``failsight.operators`` reusable DataFrame operators (windows, dedupe, ...)
* ``failsight.plans``     batch jobs, one function per report or task
* ``failsight.streaming`` Structured Streaming jobs
"""

__version__ = "0.1.0"
