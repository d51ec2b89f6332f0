"""Readers and writers: input tables, the raw zone, bronze tables and the weather service."""
