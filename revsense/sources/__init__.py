"""Readers and writers: review tables, JSON Lines exports, topic folders and Kafka, prediction history."""
