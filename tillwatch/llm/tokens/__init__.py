"""Tokenize texts and convert the token ids into files or training sequences."""
