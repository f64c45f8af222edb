"""Output storage: the shared scratch folder, published versions, CSV and plain files."""
