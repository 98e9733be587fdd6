"""Source-agnostic DataFrame operators for tables of entities and periods."""
