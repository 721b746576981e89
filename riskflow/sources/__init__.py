"""Data sources and sinks: table definitions, the warehouse and landing directories."""
