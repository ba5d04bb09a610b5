"""Models trained across all meters with Spark MLlib."""
