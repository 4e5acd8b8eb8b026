"""Readers and writers: the landed feed tables, delimited files and published outputs."""
