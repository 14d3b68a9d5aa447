"""Structured Streaming jobs: the detector (event, arrival and processing
clocks), sliding windows, live counters, retry dedupe, the alert sink, alert
counters and the end-to-end pipeline, plus helpers to run them over a
bounded replay."""
