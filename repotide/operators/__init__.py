"""DataFrame transformations for deriving, upserting and reporting on datasets."""
