"""File and scratch space utilities. Paths may be on any Hadoop-compatible file system."""
