"""Readers and writers for text folders, word lists, ranked files and stored tables."""
