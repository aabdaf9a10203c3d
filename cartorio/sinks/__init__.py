"""Output sinks. Files are never overwritten: output is written to a new folder and then committed."""
