"""DataFrame transforms.  Unless noted, each works on batch and streaming frames."""
