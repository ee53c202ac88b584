"""Readers and writers: topic dumps, archives, Avro, JSON files, bulk exports."""
