"""Registry data model: file layouts, table schemas, and code and status constants."""
