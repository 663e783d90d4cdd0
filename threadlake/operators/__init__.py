"""DataFrame-to-DataFrame transformations. They take no storage paths and publish no output."""
