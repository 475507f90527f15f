"""Structured Streaming: change-log ingest, streaming bars, drawdown, mirrors and live views."""
