"""Cluster runtime utilities: shared file system access, scratch space and concurrent Spark actions."""
