"""Readers and writers: the archive, landed files, stored positions, TSV lines and Kafka streams."""
