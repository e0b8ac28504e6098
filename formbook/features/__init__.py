"""DataFrame transformations for cleaning football data and building features."""
