"""Readers for declared tables and staged files, and decoders for each feed's raw responses."""
