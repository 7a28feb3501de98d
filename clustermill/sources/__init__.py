"""Readers and writers. All readers use an explicit schema, and paths may be any Hadoop URI."""
