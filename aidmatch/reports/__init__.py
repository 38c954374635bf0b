"""Reports for coordinators, implemented as DataFrame transformations."""
