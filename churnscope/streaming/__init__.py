"""The scoring service as a Structured Streaming job."""
