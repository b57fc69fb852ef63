"""Readers of the tracker tables and the landed feed, and the sinks that store results."""
