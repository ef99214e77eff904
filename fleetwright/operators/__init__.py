"""Fleet analyses, implemented as DataFrame transformations."""
