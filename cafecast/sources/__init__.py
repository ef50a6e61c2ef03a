"""Readers of the input tables, payload decoders and keyed table writers."""
