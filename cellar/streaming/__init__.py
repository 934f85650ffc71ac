"""Message-log sources, shared message transforms and Structured Streaming jobs."""
