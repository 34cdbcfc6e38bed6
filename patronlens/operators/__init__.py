"""DataFrame transformations and models. Operators take column names as arguments and do no file I/O."""
