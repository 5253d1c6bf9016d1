"""Readers and writers: text files, headerless CSV tables, topics and
database tables."""
