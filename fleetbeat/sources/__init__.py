"""Readers and writers: report tables, landed snapshots, protobuf payloads, published outputs."""
