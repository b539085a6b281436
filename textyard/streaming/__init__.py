"""Structured Streaming jobs with replayable sources, exactly-once sinks and bounded state."""
