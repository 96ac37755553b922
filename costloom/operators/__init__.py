"""DataFrame transformations. A few materialize intermediate results in the shared folder."""
