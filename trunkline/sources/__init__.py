"""Decoders for landed responses and scans of remote sources.

Decoders take a DataFrame of response bodies, so they work the same on
responses fetched live (see ``fetch``) and on responses already landed in
tables.
"""
