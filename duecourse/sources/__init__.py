"""Read raw tables and publish outputs on any file system that Spark can access."""
