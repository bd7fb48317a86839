"""Corpus operators for training data: tokens, duplicates, languages, repetition, leaks and captures."""
