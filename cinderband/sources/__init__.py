"""Readers and writers. All formats are read and written on the executors."""
