"""Provider-agnostic DataFrame transformations."""
