"""Jobs that compose operators and publish their result as one new snapshot."""
