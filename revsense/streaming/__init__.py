"""Structured Streaming jobs: score and store, counters, spike alerts, quarantine, windows."""
