"""Operators that clean, filter, score and format text corpora for training language models."""
