"""Audits of the vendor feed and the lake, and reconciliations between them."""
