"""Input tables, source system codes and readers for raw downloads."""
