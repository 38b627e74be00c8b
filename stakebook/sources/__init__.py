"""Readers and writers: input tables, archives, delimited files, manifests and the warehouse."""
