"""Readers and writers of trip files and the week-partitioned trip table."""
