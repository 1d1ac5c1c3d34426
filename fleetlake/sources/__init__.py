"""Readers and writers: landing files, layer tables, exports."""
