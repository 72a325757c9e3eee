"""Streaming and incremental maintenance of the football fact table and pair chemistry."""
