"""DataFrame transformations that make up the invoice follow-up pipeline."""
