"""Structured Streaming jobs that keep evidence tables current as history arrives."""
