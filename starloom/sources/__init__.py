"""Readers and writers for input directories, the warehouse, text files and relational databases."""
