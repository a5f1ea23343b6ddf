"""Entity resolution for addresses and property ids."""
