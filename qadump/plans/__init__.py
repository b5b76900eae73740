"""End-to-end jobs over a landing folder of dump tables, and their sinks."""
