"""Streaming jobs that keep transaction metrics current as data arrives."""
