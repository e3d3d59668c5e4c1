"""Relational operators over the registry's layers: ``DataFrame -> DataFrame``."""
