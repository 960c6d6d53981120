"""DataFrame building blocks and the reports built from them."""
