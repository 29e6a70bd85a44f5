"""Structured Streaming forms of the bucket metrics, daily feed KPIs and alert job."""
