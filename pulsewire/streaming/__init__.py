"""Structured Streaming runners and their sinks.

Every runner reads a topic log as a stream (files here, Kafka in production via
``sources.logs.kafka_records``), applies the same operators as the batch jobs, and writes
through a sink that is idempotent per micro-batch id, so a batch replayed after a failure
leaves the stored result unchanged. Progress is saved in the checkpoint folder after each
micro-batch; starting a runner again with the same folder resumes where it stopped.
"""
