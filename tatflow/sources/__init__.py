"""Readers: landed tables, CSV feeds, stored facts and arrival notifications."""
