"""Readers and writers: tables, the message topic, reports and models."""
