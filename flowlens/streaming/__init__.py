"""Structured Streaming jobs that keep the curated tables and reports current."""
