"""Lexicon-based sentiment analysis of posts and evaluation of the lexicon."""
