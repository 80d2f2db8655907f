"""Study pipeline steps, implemented as DataFrame transformations."""
