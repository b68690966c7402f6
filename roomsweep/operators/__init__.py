"""DataFrame-to-DataFrame transformations. Rows are only ever joined or aggregated within a ``site_id``."""
