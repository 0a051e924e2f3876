"""Landed inputs and the Bronze operators that parse them."""
