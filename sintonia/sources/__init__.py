"""Declared schemas, table readers and writers, and recording-archive listers."""
