"""Raw table access and the JSON file archive."""
