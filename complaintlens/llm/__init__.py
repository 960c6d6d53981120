"""Jobs that turn raw pages, documents and conversations into training data."""
