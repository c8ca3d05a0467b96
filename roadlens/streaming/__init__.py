"""Live jobs on Structured Streaming, and the sinks they write through."""
