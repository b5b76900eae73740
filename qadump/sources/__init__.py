"""Readers: landed dump lines, XML dump files, archives and catalog storage."""
