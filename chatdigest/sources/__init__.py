"""Readers, topic transports and sinks: the edges of every job."""
