"""Readers and writers: input tables, the framed event topic and the landed lake."""
