"""The jobs of the clean, master and report layers, as DataFrame transformations."""
