"""DataFrame transformations that are independent of how their input is stored."""
