"""Readers: the shop's tables, files, relational stores, catalogs and topics."""
