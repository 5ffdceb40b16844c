"""Readers for keyed-record feeds, batch and streaming."""
