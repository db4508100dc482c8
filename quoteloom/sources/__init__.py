"""Data sources and sinks: endpoints, topics, files, databases and the warehouse."""
