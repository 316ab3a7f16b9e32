"""Structured Streaming jobs that keep the profile inputs current as rows land."""
