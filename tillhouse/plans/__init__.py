"""The end-to-end pipeline, from source files to the sales mart."""
