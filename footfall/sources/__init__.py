"""Readers: the action-log topic (batch dump, file stream or Kafka), text and feeds."""
