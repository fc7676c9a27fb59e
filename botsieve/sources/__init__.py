"""Readers and writers: tables, topic dumps and streams, log files, registries."""
