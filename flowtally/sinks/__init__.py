"""Writers of tab-separated summary and ranking text."""
