"""Price models, implemented as DataFrame transformations."""
